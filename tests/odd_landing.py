"""Generate a synthetic landing area with deliberately malformed data for fuzz testing.

IDs are drawn from small pools so that they collide, differ only in case or padding, and sort differently by
code point than by UTF-16 code unit. Any JSON node may be replaced with junk, and any file body may be corrupted.
"""

import json
import random
from datetime import timedelta
from itertools import product

from tests.samples import (
    DataArea,
    contract,
    day_partition_key,
    hash_spec,
    hours_after_start,
    field_mapping_spec,
)

JUNK_VALUES = [
    None,
    "",
    0,
    1,
    7.5,
    True,
    False,
    "true",
    [],
    {},
    ["x"],
    {"id": "x"},
    " ",
]
CONVERSATIONS = [
    "c1",
    "C1",
    "c2",
    " c2",
    "c3",
    "～",
    "😀",
    'q"\\',
    "{surveyId}",
    "Ñ",
    "ñ",
    "0a89aa8f-074a-0de9-ECC2-1c2df6671258",
]
SESSIONS = ["s1", "S1", "s2", "{conversationId}"]
FOLDERS = ["1", "1", "1", "2", "4", "10", "x-y"]
ORGANIZATIONS = ["org-1", "org-1", "org-2", "org-4", "org_10", "ORG-1", "1", "org-x-y"]
DATES = [
    "2026-03-02",
    "2026-03-02",
    "2026-3-3",
    "2026-03-04",
    "2026-02-17",
    "2026-02-30",
    "2026-03-02\n",
]
TIMES = [
    "2026-03-02T10:00:00Z",
    "2026-03-02 05:00:00-05:00",
    "2026-03-02T10:00:00.0005",
    "2026-03-01T23:59:59.999999+01:30",
    None,
]
BAD_TIMES = [
    "",
    " 2026-03-02T10:00:00Z",
    "2026-03-02",
    "2026-02-30T10:00:00Z",
    "2026-03-02T10:00:00.1234567Z",
    1772,
    True,
    [1],
]
TURNS = [1, 2, -7.9, "+3", " 4 ", "007", 2**63 - 1, -(2**63), None]
BAD_TURNS = ["7.9", "", "٣", True, 2**63, 1e30, "1\n2", {"n": 1}]
NAMES = [" José　", "José", "straße", "ﬁn\x1f", "¨a", "ø Ｋ", "한", "", 12, None]
TAGS = "conversations surveys transcripts recordings transcript_events adherence schedules forecasts notes".split()


class LandingFuzzer(random.Random):
    def some(self, factory, max_count=3):
        return [factory() for _ in range(self.randint(0, max_count))]

    def rarely(self, default, *alternatives, chance=0.1):
        return self.choice(alternatives) if self.random() < chance else default

    def spoiled(self, value, chance):
        if self.random() < chance:
            return self.choice(JUNK_VALUES)
        if isinstance(value, dict):
            return {
                name: self.spoiled(child, chance)
                for name, child in value.items()
                if self.random() > chance / 2
            }
        return (
            [self.spoiled(element, chance) for element in value]
            if isinstance(value, list)
            else value
        )

    def text(self, value, chance=0.04):
        value = self.spoiled(value, chance)
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        text = self.rarely(
            text,
            text.replace('"sessionId": ', '"sessionId": ["overridden"], "sessionId": '),
        )
        if isinstance(value, dict) and value:
            return self.rarely(
                text, f'{{"{next(iter(value))}": "overridden", {text[1:]}'
            )
        return text

    def damaged(self, text):
        corruptions = [
            None,
            "",
            text * 2,
            text[:-2],
            text + "]",
            f"{text},{text}",
            "﻿﻿" + text,
            "<html>",
            "NaN",
        ]
        return self.rarely(self.rarely(text, f"﻿{text}\r\n"), *corruptions)

    def body(self, value, chance=0.04):
        return self.damaged(self.text(value, chance))

    def time(self):
        return hours_after_start(self.choice([-100, -1, 0, 0, 0.5, 1, 30, 170]))

    def download_key(self, root, index):
        key = day_partition_key(
            root,
            self.choice(FOLDERS),
            self.choice([1, 2, 2, 3, 4, 9]),
            f"p{index}.json",
        )
        replacements = [
            (".json", ".JSON"),
            (".json", ".json.tmp"),
            ("=03", "=3"),
            ("=03/day=0", "=02/day=3"),
            ("/p", "/a b/p"),
            ("/org", "/_old/org"),
            ("org_id=", ""),
        ]
        return self.rarely(
            key,
            *(key.replace(*replacement) for replacement in replacements),
            chance=0.2,
        )

    def session(self):
        return {
            "sessionId": self.choice(SESSIONS),
            "mediaType": self.rarely("voice", "Voice", "chat", chance=0.3),
            "recording": self.choice([True, False, "true", 1, None]),
            "segments": self.some(
                lambda: {
                    name: self.choice(TIMES + BAD_TIMES)
                    for name in ("segmentStart", "segmentEnd")
                }
            ),
        }

    def conversation(self):
        return {
            "conversationId": self.rarely(
                self.choice(CONVERSATIONS), *(f"Rare{n}" for n in range(9))
            ),
            "conversationStart": self.choice(TIMES + BAD_TIMES),
            "surveys": self.some(
                lambda: {
                    "surveyId": self.choice(CONVERSATIONS),
                    "surveyStatus": self.choice(["Finished", "finished"]),
                }
            ),
            "participants": self.some(
                lambda: {
                    "purpose": self.choice(["agent", "customer"]),
                    "sessions": self.some(self.session),
                }
            ),
        }

    def unit(self):
        return {
            "id": self.choice(CONVERSATIONS[:4]),
            "businessUnit": {"id": self.choice(CONVERSATIONS[4:7])},
        }

    def pair(self):
        return {
            "communicationId": self.choice(SESSIONS),
            "conversationId": self.choice(CONVERSATIONS),
        }

    def transcript(self, index):
        folder = self.choice(
            [
                "ALB/atn",
                "ALB/atn",
                "ALB/atn_legal",
                "BAD/atn",
                "TEX/atn",
                "ZOL/atn",
                "CYC/atn",
                "NONE",
            ]
        )
        allow_invalid = folder in ("BAD/atn", "NONE") and self.random() < 0.6
        untyped_fields = {
            **{
                name: self.choice(NAMES)
                for name in (
                    "client_name",
                    "client_last_name",
                    "interaction_result",
                    "Turns",
                )
            },
            "client_dni": self.choice(["007", 12, "12\n3", " 5 "]),
            "cloud_id": self.rarely(
                f"c{self.randrange(200)}", *CONVERSATIONS, chance=0.3
            ),
            "trace_id": self.rarely(
                f"t{self.randrange(200)}", "t1", " t1", "T1", "c1", chance=0.3
            ),
            "messages": self.rarely(
                self.some(lambda: {"role": "user", "content": self.choice(NAMES)}),
                " Sí ",
            ),
        }
        timestamp_fields = {
            name: self.choice(TIMES + BAD_TIMES * allow_invalid)
            for name in ("started_at", "exported_at")
        }
        document = {
            name: self.spoiled(value, 0.06)
            for name, value in untyped_fields.items()
            if self.random() > 0.05
        }
        document |= timestamp_fields | {
            "turns": self.choice(TURNS + BAD_TURNS * allow_invalid)
        }
        key = f"providers/{folder}/{self.randrange(10**6)}-{index}{self.rarely('.json', '.Json', '.txt')}"
        return (
            key,
            hours_after_start(30) if allow_invalid else self.time(),
            self.body(self.rarely(document, [], None, chance=0.2 * allow_invalid), 0),
        )

    def event(self, index):
        millis = int(self.time().timestamp() * 1000)
        event_body = {
            "eventTime": self.rarely(
                millis,
                millis - 1,
                float(millis),
                str(millis),
                -1,
                4102444800000,
                4102444800001,
                chance=0.3,
            ),
            "conversationId": self.rarely(
                self.choice(CONVERSATIONS), "never downloaded"
            ),
            "sessionId": self.choice(SESSIONS),
            "communicationId": self.choice([None, "", "s2"]),
        }
        name = f"{self.rarely('', 'sub/')}e{index // 4}{self.rarely('.json', '.JSON')}"
        key = f"events/org_id={FOLDERS[2 + index % 4]}/{name}"
        return (
            key,
            self.time() + timedelta(microseconds=self.choice([0, 1])),
            self.body({"detail": {"eventBody": event_body}}),
        )

    def delivery(self):
        organizations = [
            "platform-a",
            "platform-b",
            "PLATFORM-A",
            "org-1",
            "org-7",
            "org-9",
            "None",
            "other",
        ]

        def make_record():
            entries = self.some(
                lambda: {
                    "organization_id": self.choice(organizations),
                    "ids": self.some(self.pair),
                }
            )
            return {
                "tag": self.choice(['}{ "\n', "\\", "]["]),
                "organizations": entries,
            }

        concatenated = self.choice(["", "\n", " \r\n"]).join(
            self.some(lambda: self.text(make_record()), 4)
        )
        return self.damaged(
            self.rarely(
                concatenated,
                self.text(self.some(make_record)),
                concatenated + "[]",
                chance=0.2,
            )
        )

    def export_key(self, index):
        folder = self.choice(["transcripts", "recordings", "other"])
        return f"exports/{folder}/{index}{self.rarely('.csv', '.CSV', '.csv.txt')}"

    def export(self):
        values_by_column = {
            "conversationId": CONVERSATIONS[:5] + [""],
            "conversacion_id": CONVERSATIONS + [" "],
            "communicationId": SESSIONS + [""],
            "Organizacion": ORGANIZATIONS[:5] + [" org-1 ", ""],
            "caso_uso_nombre": ["A", "A ", "a", 'B/"C",\r\nD', ""],
            "bucket_nombre": ["north"] * 12 + [" north", "south"],
            "prefix_nombre": ["p"],
            "cola_nombre": ["x,y"],
        }
        header = [
            name
            for name in values_by_column
            if self.random() < (0.9 if name == "Organizacion" else 0.65)
        ]
        header += self.rarely([], header[:1])
        self.shuffle(header)

        def format_field(text):
            quoted = '"' + text.replace('"', '""') + '"'
            return (
                quoted
                if set(text) & set(",\n")
                else self.rarely(
                    self.choice([text, quoted]), quoted + 'x"y', chance=0.02
                )
            )

        def make_line():
            fields = [
                format_field(self.choice(values_by_column[name])) for name in header
            ]
            return ",".join(self.rarely(fields, [], fields[:-1], [*fields, "surplus"]))

        lines = [
            ",".join(map(format_field, header)),
            *self.some(make_line, 14),
            self.rarely("", '"unclosed,\n'),
        ]
        text = self.choice(["\n", "\r\n"]).join(lines)
        return self.rarely(
            text, "﻿" + text, text.rstrip(), "\n" + text, "", None, chance=0.25
        )

    def request(self):
        def make_entry():
            ids = self.some(
                lambda: self.choice(
                    [*CONVERSATIONS, "Rare1", "Rare2", "RARE3", "nowhere"]
                ),
                6,
            )
            return {
                "date": self.choice(DATES),
                "organization_id": self.choice(ORGANIZATIONS),
                "ids": ids,
            }

        return self.choice([make_entry(), self.some(make_entry)])

    def organizations(self):
        def make_item():
            unit = {
                "managementUnitId": "m1",
                "businessUnitId": self.choice(SESSIONS),
                "conversationId": self.rarely(None, "c1"),
            }
            return self.rarely(
                f"e{self.randrange(18)}", self.pair(), unit, "sub/e3", chance=0.3
            )

        return self.some(
            lambda: {
                "organization_id": self.choice(ORGANIZATIONS),
                "ids": self.some(make_item, 6),
            }
        )

    def run(self, keys_by_table):
        source, table, compatible_tags = self.choice(
            [
                *[(None, None, TAGS + ["transcript_events"] * 4)] * 4,
                (None, "id_lists", TAGS),
                ("contracts", None, TAGS),
                ("conversations_details", None, TAGS),
                ("management_unit_list", self.choice([None, "unit_files"]), TAGS[5:8]),
                ("requests", "requests", TAGS[:4]),
                ("requests", "csv_exports", TAGS[2:4]),
                ("requests", "event_batches", TAGS[4:5]),
                ("requests", None, TAGS[3:4]),
            ]
        )
        tags = [
            self.rarely(
                self.choice(compatible_tags),
                "paused",
                "Surveys",
                "doubled",
                "adherence",
                chance=0.04,
            )
            for _ in range(3)
        ]
        tag_fields = self.rarely(
            self.choice([{"tag": tags[0]}, {"tags": tags}]),
            {"tags": "all"},
            {"tag": "all"},
            {"tag": tags[0], "tags": tags},
        )
        event = {
            "ids_source": self.rarely(source, "warehouse", chance=0.03),
            "date": self.choice(DATES),
            "detail": {},
        }
        self.rarely(event, event["detail"]).update(tag_fields)
        if table:
            parent, name = self.choice(
                [(event, "ids_location"), (event["detail"], "object")]
            )
            parent[name] = {
                "key": self.rarely(
                    self.choice(keys_by_table[table]),
                    "absent/year=2026/month=3/day=5/x",
                )
            }
        elif source is None:
            event["organizations"] = self.organizations()
            event["ids_location"] = self.rarely(
                None, {"key": "unread/year=2025/month=1/day=1/x"}, chance=0.3
            )
        filters = {
            "cliente_prefijo": "ALB",
            "operacion_prefijo": "ATN",
            "organization_id": "org-1",
        }
        return event | {
            name: value for name, value in filters.items() if self.random() < 0.3
        }

    def backfill(self):
        filters = {
            "cliente_prefijo": self.rarely("ALB", "alb", "A B", 7),
            "operacion_prefijo": self.rarely("ATN", "", None),
            "organization_id": self.rarely("org-1", "org-01", "1", chance=0.3),
        }
        event = {
            "tag": self.rarely("recordings", "surveys"),
            "ids_source": "requests",
            "date": self.choice(DATES),
        }
        return event | {
            name: value for name, value in filters.items() if self.random() < 0.4
        }

    def curated(self):
        ids = [*CONVERSATIONS, *(f"k{n}" for n in range(40)), "", None]
        queues = [
            "q1",
            "Q1",
            "q2",
            "q3",
            "off",
            "twice",
            "blank",
            "ten",
            "unlisted",
            None,
        ]
        start_times = [
            hours_after_start(-312),
            hours_after_start(-300),
            hours_after_start(-288),
            hours_after_start(0),
            hours_after_start(23.99),
            hours_after_start(24),
            None,
        ]
        sessions = [
            (
                self.choice(ids),
                self.choice([True, True, True, False, None]),
                self.choice(start_times),
                self.choice(["ALB", "ALB", "alb", "", None]),
                self.choice(["ATN", "ATN", "AT", "", None]),
                self.rarely(self.time(), None),
            )
            for _ in range(400)
        ]
        segments = [
            (self.choice(ids), self.choice(queues), self.rarely(self.time(), None))
            for _ in range(110)
        ]
        sessions += [
            (name, True, hours_after_start(48), "ALB", "ATN", None)
            for name in ("piloted", "regular")
        ]
        segments += [("piloted", "pilot", None), ("regular", "q1", None)]
        catalog = [
            ("Q1", "One", "1", "SALES/NEW", "north", "p", "ORG_01"),
            ("q2", None, "1", " SALES/NEW ", " north", "p ", "ORG_01"),
            ("q3", 'Three, "3"', "1", None, None, None, "ORG_04"),
            ("pilot", "Pilot", "1", "SALES/NEW", "south", "p", "ORG_01"),
            ("off", "Off", " 1", "CARE", "north", "p", "ORG_01"),
            ("twice", "Twice", "0", "CARE", "north", "p", "ORG_02"),
            ("twice", "Twice", "1", "CARE", "north", "p", "ORG_02"),
            ("twice", "Twice", "1", "BILLS", "north", "b", "ORG_02"),
            ("blank", "Blank", "1", "", "north", "p", " "),
            ("ten", "Ten", "1", "", "north", "p", "ORG_10"),
            (None, "Null", "1", "CARE", "north", "p", "ORG_01"),
        ]
        return {
            "call_sessions": sessions * 2,
            "call_segments": segments * 2,
            "queue_catalog": catalog + catalog[:2],
        }


def edge_case_contracts():
    mapping_chain = {
        f"link{n}": field_mapping_spec(f"link{n + 1}") for n in range(4)
    } | {"link4": field_mapping_spec("consumidor_id")}
    dedup_config = {
        "enabled": True,
        "record_key": ["interaccion_resultado", "consumidor_id"],
        "order_by": [
            "consumidor_nombre",
            "interaccion_turnos",
            "interaccion_fecha_fin",
        ],
        "order_type": ["DESC", "Desc"],
    }
    mixed_type_hash = hash_spec(
        "link0", "interaccion_turnos", "interaccion_fecha_fin", delimiter="|"
    )
    reordered_transforms = [
        {"type": "remove_accents", "columns": ["consumidor_nombre"]},
        {"type": "trim", "selector": "all-string"},
    ]
    legal_contract = contract(
        source={"prefix_pattern": "providers/ALB/atn_legal/"},
        transformations=reordered_transforms,
    )
    legal_contract["columns"][2]["source_column"] = "client_last_name"
    return {
        "contracts/legal.JSON": legal_contract,
        "contracts/bad.json": contract("BAD", "org-2"),
        "contracts/tex.json": contract(
            "TEX",
            "org-2",
            {"base_grupo": mixed_type_hash, **mapping_chain},
            deduplication=dedup_config,
        ),
        "contracts/zol.json": contract(
            "ZOL", "org-4", deduplication={"enabled": False}, transformations=[]
        ),
        "contracts/idle.json": contract("IDLE"),
        "contracts/circle.json": contract(
            "CYC",
            technical={
                "cargue_fecha_id": field_mapping_spec("cargue_id"),
                "own": field_mapping_spec("own"),
            },
        ),
        "contracts/unknown.json": contract(
            "CYC", technical={"base_nombre": {"calculus_type": "guess"}}
        ),
        "contracts/cut.json": '{"organization": "org-',
        "contracts/readme.txt": "Not a contract.",
    }


def populate_landing_area(area: DataArea, seed: int) -> None:
    fuzzer = LandingFuzzer(seed)
    downloads = {
        "conversation_files": ("conversations_details", fuzzer.conversation),
        "unit_files": ("management_unit_list", fuzzer.unit),
    }
    bodies = {
        table: {
            fuzzer.download_key(root, n): fuzzer.body(
                {"endpoint": fuzzer.some(make_entry, 6)}
            )
            for n in range(70)
        }
        for table, (root, make_entry) in downloads.items()
    }
    # On this day, the only conversations belong to an organization with no configured server.
    bodies["conversation_files"][
        day_partition_key("conversations_details", 4, 20)
    ] = '{"endpoint": [{"conversationId": "c1"}]}'
    survey_page = {
        "endpoint": [
            {
                "conversationId": "c1",
                "surveys": [{"surveyId": "c1", "surveyStatus": "Finished"}],
            }
        ]
    }
    for day in ("year=0001/month=01/day=01", "year=9999/month=12/day=31"):
        bodies["conversation_files"][
            f"conversations_details/org_id=1/{day}/far.json"
        ] = json.dumps(survey_page)
    bodies["event_batches"] = {
        f"batches/year=2026/month=03/day=02/d{n}": fuzzer.delivery() for n in range(60)
    }
    bodies["csv_exports"] = {fuzzer.export_key(n): fuzzer.export() for n in range(120)}
    requests = {
        f"requests/{n}.json": fuzzer.body(fuzzer.request(), 0.02) for n in range(70)
    }
    id_lists = {
        f"id_lists/{n}": fuzzer.body(
            fuzzer.choice(
                [fuzzer.organizations(), {"organizations": fuzzer.organizations()}]
            )
        )
        for n in range(20)
    }
    keys_by_table = {
        table: list(files)
        for table, files in {
            **bodies,
            "requests": requests,
            "id_lists": id_lists,
        }.items()
    }
    bodies["request_files"] = requests | id_lists
    bodies["run_events"] = {
        f"run-{n}": fuzzer.body(fuzzer.run(keys_by_table), 0.02) for n in range(400)
    }
    for day, source in product(
        ("0001-01-01", "9999-12-31"), ("requests", "conversations_details")
    ):
        bodies["run_events"][f"{source}-{day}"] = json.dumps(
            {"tag": "recordings", "ids_source": source, "date": day}
        )
    bodies["backfill_events"] = {
        f"run-{n}": fuzzer.body(fuzzer.backfill()) for n in range(390, 460)
    }
    tables = {
        table: [(key, fuzzer.time(), body) for key, body in files.items()]
        for table, files in bodies.items()
    }
    tables["run_events"] += tables["run_events"][:60]
    tables["transcript_files"] = [fuzzer.transcript(n) for n in range(260)]
    tables["event_files"] = [fuzzer.event(n) for n in range(64)]
    for table, rows in (tables | fuzzer.curated()).items():
        area.land(table, *rows[::2])
        area.land(table, *rows[1::2])
    area.configure(edge_case_contracts())
