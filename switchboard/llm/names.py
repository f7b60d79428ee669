"""Reference data for detecting personal names and generating synthetic ones, by script and gender."""

from __future__ import annotations

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names in English, Spanish, French, German, Russian and Greek.
GIVEN_NAMES = {
    (
        "latin",
        FEMALE,
    ): """
        Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah Helen Isabel Jane Jennifer
        Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia
        Patricia Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        MALE,
    ): """
        Alejandro Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David Diego François George Hans Jacques
        James Javier Jean John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Paul Pedro Peter Pierre Richard
        Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        FEMALE,
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        FEMALE,
    ): "Αικατερίνη Άννα Βασιλική Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        MALE,
    ): "Αλέξανδρος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        "Frau Madame Mlle Mme Mrs Ms Señora Sra Srta госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Herr Monsieur Mr Señor Sr господин κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), UNKNOWN),
}

# Function words that are capitalized at the start of a sentence and must not be mistaken for surnames.
NAME_STOPWORDS = """
    An And As At But By For From He If In Is It Of On She That The This To Was We With
    Das Der Die Ein Und El En La Las Le Les Los Un Une De Des Du Et""".split()

# (consonants, vowels) used to generate synthetic names in each script.
SYLLABLE_LETTERS = {
    "latin": ("bdfgklmnprstvz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "greek": ("βγδκλμνπρστ", "αειο"),
}

# Suffixes for synthetic names, keyed by script, name part (given or family) and gender.
NAME_SUFFIXES = {
    "latin": {
        "given": {FEMALE: ("la", "na", "ra", "ssa"), MALE: ("do", "mir", "nus", "rik")},
        "family": dict.fromkeys(
            (FEMALE, MALE), ("berg", "dez", "ley", "mont", "ner", "son", "ton")
        ),
    },
    "cyrillic": {
        "given": {FEMALE: ("лина", "мила", "слава"), MALE: ("дан", "мир", "слав")},
        "family": {FEMALE: ("кина", "нова", "рева"), MALE: ("кин", "нов", "рев")},
    },
    "greek": {
        "given": {FEMALE: ("λία", "νίκη", "ρίνα"), MALE: ("κλής", "νίκος", "ρίων")},
        "family": {
            FEMALE: ("δάκη", "νίδου", "πούλου"),
            MALE: ("δάκης", "νίδης", "πουλος"),
        },
    },
}
