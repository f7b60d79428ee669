"""DuckDB reference queries for validating the two deduplication jobs. They compare all pairs, so use small tables."""

NEAR_DUPLICATE_GROUPS = r"""
with recursive
worded as (
    select doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') as words
    from documents
),
shingles as (
    select distinct doc_id, unnest([array_to_string(words[n:n + 3], ' ')
                                    for n in range(1, greatest(len(words) - 2, 2))]) as shingle
    from worded where len(words) > 0
),
sizes as (select doc_id, count(*) as n_shingles from shingles group by doc_id),
shared as (
    select one.doc_id as one, other.doc_id as other, count(*) as n_shared
    from shingles one join shingles other using (shingle) group by all
),
links as (
    select one, other
    from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
),
reached as (
    select doc_id, doc_id as member from documents
    union
    select doc_id, other from reached join links on one = member
)
select doc_id, coalesce(n_shingles, 0) as n_shingles, min(member) as component_id, doc_id = min(member) as kept
from reached left join sizes using (doc_id)
group by doc_id, sizes.n_shingles
"""

EMBEDDING_DUPLICATE_GROUPS = """
with recursive
directed as (
    select vec_id, label, embedding::double[] as vector
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding) and len([x for x in embedding if x != 0]) > 0
),
links as materialized (
    select one.vec_id as one, other.vec_id as other
    from directed one join directed other on one.label = other.label and len(one.vector) = len(other.vector)
    where one.vec_id != other.vec_id and list_cosine_similarity(one.vector, other.vector) >= 0.98
),
reached as (
    select vec_id, vec_id as member from embeddings
    union
    select vec_id, other from reached join links on one = member
)
select vec_id, (select count(*) from links where one = vec_id) as n_links,
       min(member) as component_id, vec_id = min(member) as kept
from reached
group by vec_id
"""
