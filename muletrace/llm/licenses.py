"""Detect licences in file trees by matching notices to templates and resolving directory inheritance.

A notice is an entire licence file, the title of a long text, or consecutive lines of legal text anywhere in a file.
Notices and templates are represented as sparse TF-IDF vectors of unigrams and bigrams, and cosine similarity is
computed by joining on the term. A single word can change the licence while barely affecting similarity, so a match
must also agree on distinguishing terms and beat the runner-up licence by a margin. Notices that cannot be identified
are reported as unrecognised. Notices are deduplicated before matching. Only DataFrame functions are used, and only
notices and paths are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    map_from_arrays,
    max_by,
    md5,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from muletrace.llm.corpus import materialize_table
from muletrace.llm.license_templates import (
    VERSION_PREFIX_PATTERN,
    FAMILY_WORDS,
    QUALIFIERS,
    RIGHTS_RESERVED,
    TEMPLATES,
)
from muletrace.operators.joins import lookup
from muletrace.sources.literal import create_literal_df

UNRECOGNISED = "Unrecognised"

_TOKEN = r"[a-z0-9À-῿]+(?:\.[0-9]+)*"
_LICENSE_FILE = r"(?i)^(un)?(licen[sc]es?|copying|copyright)([-_][\w-]+)?(\.\d+)?(\.(txt|md|rst|lesser))?$"
# Legal keywords that distinguish a notice from ordinary prose with overlapping vocabulary.
_LEGAL_CUE = r"(?i)licen[sc]|copyright|rights reserved|permission|redistribut|warrant|creative commons|\bcc(0|.by)"
_MIN_LEGAL_SHARE = 0.7
# Texts longer than this many bytes may be full licences, which are identified by their first two lines.
_TITLED_LENGTH = 2000
_TITLE = r"\A\W*+([^\r\n]{1,200}+(?![^\r\n])(?:\W*+[^\r\n]{1,200}+(?![^\r\n]))?)"
_SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*+([\w(][\w.+() -]*[\w+)])"
# Phrases that indicate a licence statement even when no template matches.
_STATEMENT = r"\b(?:licen[sc]ed|released|distributed) under\b"
# Minimum cosine similarity margin over the runner-up licence, and minimum share of template weight a notice must cover.
_MARGIN, _LEAST_COVERAGE = 0.02, 0.5


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(_TOKEN), 0)


def _extract_distinguishing_terms(tokens: Column | str) -> Column:
    """Return a struct of the licence ``families`` and other distinguishing ``terms`` (versions and qualifiers)."""
    text = array_join(tokens, " ")
    version_pattern = rf"\b(?:{VERSION_PREFIX_PATTERN})([0-9]{{1,2}}(?:\.[1-9][0-9]*)?)(?:\.0)?(?![\w.])"
    versions = array_sort(
        array_distinct(regexp_extract_all(text, lit(version_pattern), 1))
    )
    qualifiers = array(*(text.rlike(rf"\b(?:{pattern})\b") for pattern in QUALIFIERS))
    terms = struct(versions.alias("versions"), qualifiers.alias("qualifiers"))
    return struct(
        array_intersect(lit(FAMILY_WORDS), tokens).alias("families"),
        terms.alias("terms"),
    )


def _build_finding(
    rank: Column | int, similarity: Column | None, license_name: Column | str
) -> Column:
    """Build a finding struct that sorts by rank: 0 for "all rights reserved", 1 for a notice, 2 for an SPDX tag."""
    fields = {
        "rank": lit(rank),
        "similarity": lit(similarity).cast("double"),
        "license": lit(license_name),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _compute_term_frequencies(tokens_df: DataFrame, key_col: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram ``term`` in ``tokens``, per ``key_col``."""
    next_tokens = F.slice("tokens", 2, size("tokens"))
    bigrams = array_compact(
        zip_with(
            "tokens", next_tokens, lambda first, second: concat(first, lit(" "), second)
        )
    )
    terms_df = tokens_df.select(
        key_col, explode(concat("tokens", bigrams)).alias("term")
    )
    return terms_df.groupBy(key_col, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_tfidf_vectors(
    tf_df: DataFrame, key_col: str, idf_df: DataFrame
) -> DataFrame:
    """Build L2-normalised TF-IDF vectors. Out-of-vocabulary terms, such as a holder's name, get the minimum IDF."""
    weight = col("tf") * coalesce("idf", lit(1.0))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(key_col)))
    return tf_df.join(broadcast(idf_df), "term", "left").select(
        key_col, "term", (weight / norm).alias(f"{key_col}_weight")
    )


def _match_templates(
    notices_df: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return a ``finding`` for each ``notice`` with licence terms, using the most similar compatible template, if any.

    IDF is computed over the template licences, so a file's result does not depend on the other files. The broadcast
    tables are derived only from ``templates``.
    """
    rows = [(index, name, text) for index, (name, text) in enumerate(templates)]
    templates_df = create_literal_df(
        notices_df.sparkSession, rows, "number int, license string, text string"
    ).coalesce(1)
    templates_df = templates_df.select(
        struct("license", "number").alias("template"), _tokenize("text").alias("tokens")
    )
    required_terms_df = templates_df.select(
        "template", _extract_distinguishing_terms("tokens").alias("demanded")
    )
    templates_df = _compute_term_frequencies(templates_df, "template")
    raw_idf = log((len(dict(templates)) + 1) / size(collect_set("template.license")))
    idf_df = templates_df.groupBy("term").agg((1 + raw_idf).alias("idf"))
    similarities_df = (
        _build_tfidf_vectors(
            _compute_term_frequencies(notices_df, "notice"), "notice", idf_df
        )
        .join(broadcast(_build_tfidf_vectors(templates_df, "template", idf_df)), "term")
        .groupBy("notice", "template")
        .agg(
            F.round(F.sum(col("notice_weight") * col("template_weight")), 9).alias(
                "similarity"
            ),
            F.sum(col("template_weight") ** 2).alias("coverage"),
        )
        .where(col("similarity") >= min_similarity)
    )
    has_statement = array_join("tokens", " ").rlike(_STATEMENT)
    notice_terms_df = notices_df.select(
        "notice",
        _extract_distinguishing_terms("tokens").alias("marks"),
        has_statement.alias("states_terms"),
    )
    matches_family = size(array_except("demanded.families", "marks.families")) == 0
    is_compatible = (
        matches_family
        & (col("demanded.terms") == col("marks.terms"))
        & (col("coverage") >= _LEAST_COVERAGE)
    )
    candidates = collect_list(
        when(is_compatible, struct("similarity", "template.license"))
    )
    ranked_df = (
        notice_terms_df.join(
            similarities_df.join(broadcast(required_terms_df), "template"),
            "notice",
            "left",
        )
        .where(col("states_terms") | isnotnull("similarity"))
        .groupBy("notice")
        .agg(
            sort_array(candidates, asc=False).alias("candidates"),
            F.max("similarity").alias("nearest"),
        )
    )
    best = get("candidates", 0)

    def is_near_tie(candidate: Column) -> Column:
        return (candidate["license"] != best["license"]) & (
            candidate["similarity"] > best["similarity"] - _MARGIN
        )

    best_finding = _build_finding(
        (best["license"] != RIGHTS_RESERVED).cast("int"),
        best["similarity"],
        best["license"],
    )
    finding = when(best.isNotNull() & ~exists("candidates", is_near_tie), best_finding)
    return ranked_df.select(
        "notice",
        finding.otherwise(_build_finding(1, col("nearest"), UNRECOGNISED)).alias(
            "finding"
        ),
    )


def _extract_notices(files_df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Extract the ``tokens`` of each notice in each ``file``. Non-legal text ends a notice; blank lines do not."""
    tokens = col("tokens")
    in_vocab_count = size(F.filter(tokens, lambda token: token.isin(*vocabulary)))
    text_lines = F.filter(
        split("text", r"[\r\n]+"), lambda line: line.rlike(r"[\p{L}\p{N}]")
    )
    legal_lines_df = (
        files_df.where(col("text").rlike(_LEGAL_CUE))
        .select("file", posexplode(text_lines).alias("line_no", "line"))
        .select(
            "file",
            "line_no",
            col("line").rlike(_LEGAL_CUE).alias("cue"),
            _tokenize("line").alias("tokens"),
        )
        .where(
            col("cue")
            | ((size(tokens) > 0) & (in_vocab_count >= _MIN_LEGAL_SHARE * size(tokens)))
        )
        .distinct()
    )
    passage_id = col("line_no") - row_number().over(
        Window.partitionBy("file").orderBy("line_no")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "tokens")))
    passages_df = (
        legal_lines_df.withColumn("run", passage_id)
        .groupBy("file", "run")
        .agg(flatten(sorted_lines["tokens"]).alias("tokens"), F.max("cue").alias("cue"))
        .where("cue")
    )
    license_files_df = files_df.where("is_license_file").select(
        "file", _tokenize("text").alias("tokens")
    )
    title = regexp_extract("text", _TITLE, 1)
    titled_files_df = files_df.where(
        (octet_length("text") > _TITLED_LENGTH) & title.rlike(_LEGAL_CUE)
    )
    titles_df = titled_files_df.select("file", _tokenize(title))
    return passages_df.select("file", "tokens").union(license_files_df).union(titles_df)


def _parse_spdx_tag(templates: Sequence[tuple[str, str]]) -> Column:
    """Return the finding for a text's SPDX tags, or null if untagged. Multiple or unknown licences are unrecognised."""

    def normalize_tag(tag: Column) -> Column:
        return regexp_replace(lower(tag), r"(?:-only|-or-later|\+)$", "")

    tags = array_distinct(
        transform(regexp_extract_all("text", lit(_SPDX_TAG), 1), normalize_tag)
    )
    names = {name.lower(): name for name, _ in templates}
    name = try_element_at(
        map_from_arrays(lit(list(names)), lit(list(names.values()))),
        array_join(tags, " "),
    )
    finding = _build_finding(
        2, when(name.isNotNull(), 1.0), coalesce(name, lit(UNRECOGNISED))
    )
    return when(col("text").contains("SPDX-") & (size(tags) > 0), finding)


def _detect_declared_licenses(
    files_df: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best notice match per ``file`` as ``own``. A licence takes precedence over "all rights reserved"."""
    vocabulary = sorted(
        {token for _, text in templates for token in re.findall(_TOKEN, text.lower())}
    )
    notices_df = _extract_notices(files_df, vocabulary).withColumn(
        "notice", unhex(md5(array_join("tokens", " ")))
    )
    notices_df = materialize_table(notices_df, "notices")
    unique_notices_df = notices_df.select("notice", "tokens").dropDuplicates(["notice"])
    findings_df = lookup(
        notices_df.select("file", "notice"),
        _match_templates(unique_notices_df, templates, min_similarity),
        "notice",
    )
    return findings_df.groupBy("file").agg(F.max("finding").alias("own"))


def _resolve_inherited_licenses(files_df: DataFrame) -> DataFrame:
    """Return the finding and path of the nearest licence file in each ``directory`` or its ancestors, as ``above``."""
    finding_with_path = struct(
        coalesce("own", _build_finding(0, None, UNRECOGNISED)).alias("finding"), "path"
    )
    license_files_by_dir = files_df.where("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    ancestors = transform(
        "directory", lambda _, depth: F.slice("directory", 1, depth + 1)
    )
    ancestors_df = (
        files_df.select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    ancestor_licenses_df = lookup(
        ancestors_df,
        license_files_by_dir.agg(F.max(finding_with_path).alias("above")),
        "ancestor",
    )
    return ancestor_licenses_df.groupBy("directory").agg(
        max_by("above", size("ancestor")).alias("above")
    )


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect the licence for each row of ``files_df`` (``doc_id``, ``repo``, ``path``, ``text``).

    ``templates`` contains (licence name, text) pairs. The result has ``doc_id``, ``repo``, ``path``, ``license``,
    the ``similarity`` of the matched notice, the ``license_path`` of the file containing that notice, and the
    ``origin``: ``own``, ``inherited`` or ``none``.

    The order of precedence is the file's SPDX tag, its own notice, then the nearest licence file in its directory or
    an ancestor within the same repository. If that source cannot be identified confidently, including when two
    licences tie, the result is ``Unrecognised``, with no fallback to a higher directory.

    Files with null or empty text can only inherit a licence, and files with a null path cannot inherit one. A null
    ``repo`` is treated as its own repository. Duplicate rows are preserved, and empty input produces an empty result.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    dir_parts = F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    files_df = files_df.select("doc_id", "repo", "path", "text").withColumns(
        {
            "file": struct("doc_id", xxhash64("repo", "path", "text").alias("digest")),
            "directory": when(
                isnotnull("path"), concat(array(col("repo").cast("string")), dir_parts)
            ),
            "is_license_file": coalesce(
                try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE), lit(False)
            ),
        }
    )
    tagged_df = files_df.withColumn("tag", _parse_spdx_tag(templates)).drop("text")
    declared_df = lookup(
        tagged_df,
        _detect_declared_licenses(files_df, templates, min_similarity),
        "file",
        "left",
    )
    declared_df = materialize_table(
        declared_df.withColumn("own", coalesce("tag", "own")).drop("tag"), "files"
    )
    has_own_license = isnotnull("own")
    finding = coalesce("own", "above.finding")
    return lookup(
        declared_df, _resolve_inherited_licenses(declared_df), "directory", "left"
    ).select(
        "doc_id",
        "repo",
        "path",
        finding["license"].alias("license"),
        finding["similarity"].alias("similarity"),
        when(has_own_license, col("path"))
        .otherwise(col("above.path"))
        .alias("license_path"),
        when(has_own_license, "own")
        .when(isnotnull("above"), "inherited")
        .otherwise("none")
        .alias("origin"),
    )
