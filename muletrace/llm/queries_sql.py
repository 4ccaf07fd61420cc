"""DuckDB reference implementations of the corpus queries, limited to the parts that can be expressed in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

_LINKED_SETS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= {{percent}} * (a.size + b.size - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached),
grouped AS (
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
    FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) LEFT JOIN sizes USING (doc_id))"""

NEAR_DUPLICATE_GROUPS = f"""{_LINKED_SETS.format(percent=85)}
SELECT doc_id, n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM grouped LEFT JOIN (SELECT one AS doc_id, count(*) AS n_links FROM links GROUP BY one) USING (doc_id)
"""

MINHASH_GROUPS = f"""{_LINKED_SETS.format(percent=80)}
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept FROM grouped
"""

# Each iteration caps the sources that exceed their limit and redistributes the remainder among the others.
SOURCE_TARGETS = f"""
WITH RECURSIVE sizes AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source),
levels(level) AS (
    SELECT sum(source_size) / sum(weight) FROM sources
    UNION
    SELECT (
        SELECT (sum(source_size) - sum(if(weight * level > 3 * source_size, 3 * source_size, 0)))
            / sum(if(weight * level > 3 * source_size, 0, weight))
        FROM sources)
    FROM levels)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
