"""Group the spelling variants in a vocabulary using an index of trie-node pairs (Brodal and Gąsieniec, 1996).

Each node in the trie of the words and in the trie of the reversed words gets an ID. Splitting a word around a skipped
letter or an insertion point gives a prefix and a suffix, and therefore a pair of integer node IDs.

* Two words differ by one substitution if and only if they have the same pair around a skipped letter.
* A word is another with one letter deleted if and only if its pair around an insertion point matches the other's pair
  around a skipped letter.

Matches need no string comparison or verification. At most one word per letter of the alphabet shares a pair, so there
are no hot keys. Words are joined to per-pair aggregates, so neighbours are never enumerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from muletrace.functions.arithmetic import zero_if_null
from muletrace.llm.corpus import (
    materialize_with_metrics,
    repartition_small_input,
    materialize_table,
)
from muletrace.llm.text import ascii_lower
from muletrace.llm.tries import ROOT, with_trie_paths
from muletrace.operators.joins import lookup
from muletrace.operators.ordering import with_row_number
from muletrace.session import run_concurrently

# The ASCII letters and the upper quarter of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"

_NODE_PAIR_KEY = ["prefix", "suffix"]


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing A to Z.

    Null texts produce no rows. Duplicate input rows produce duplicate output rows.
    """
    matches = regexp_extract_all(
        "text", lit(f"(?<![{letters}])[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    return (
        repartition_small_input(docs)
        .select("doc_id", explode(matches).alias("word"))
        .withColumn("word", ascii_lower("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Count rows per ``word`` as ``n``, keeping words with at least ``min_length`` code points and ``min_count`` rows."""
    counts = (
        occurrences.where(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.where(col("n") >= min_count)


def _build_node_pairs(
    words: DataFrame, num_words: int, max_word_length: int, block_words: int
) -> DataFrame:
    """Build the ``prefix`` and ``suffix`` node pairs around each skipped letter (``skips``) and insertion point.

    A pair is emitted only if both nodes are shared with other words. Deleting any letter of a run such as "ll" gives
    the same word, so ``shortens`` is set only for the first letter of the run.
    """

    def build_paths(ranked: DataFrame, output_col: str) -> DataFrame:
        paths = with_trie_paths(ranked, num_words, max_word_length, block_words)
        return paths.select(
            "word_id", array_prepend("path", lit(ROOT).cast("long")).alias(output_col)
        )

    reversed_words = words.select("word_id", reverse("word").alias("word"))
    prefix_paths, suffix_paths = run_concurrently(
        words.sparkSession,
        lambda: build_paths(words.withColumn("rank", col("word_id")), "prefixes"),
        lambda: build_paths(
            with_row_number(reversed_words, ["word"], "rank", start=0), "suffixes"
        ),
    )

    def build_pairs(num_skipped: int) -> Column:
        def build_pair(prefix: Column, position: Column) -> Column:
            is_run_start = ~get("letters", position).eqNullSafe(
                get("letters", position - 1)
            )
            return struct(
                prefix.alias("prefix"),
                get("suffixes", size("letters") - position - num_skipped).alias(
                    "suffix"
                ),
                lit(num_skipped == 1).alias("skips"),
                (is_run_start & lit(num_skipped == 1)).alias("shortens"),
            )

        return F.filter(
            transform("prefixes", build_pair), lambda pair: pair["suffix"].isNotNull()
        )

    words_with_paths = (
        words.join(prefix_paths, "word_id")
        .join(suffix_paths, "word_id")
        .withColumn("letters", split("word", ""))
    )
    return words_with_paths.select(
        "word_id", "n", inline(concat(build_pairs(1), build_pairs(0)))
    )


def _summarize_neighbours(pairs: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and the ``best`` candidate for each ``word_id`` that has neighbours.

    The best candidate is the most frequent one, and may be the word itself.
    """
    skips = col("skips")
    shortens = col("shortens")
    sort_key = struct((-col("n")).alias("rarity"), "word_id")
    conditions = {"skipping": skips, "longer": shortens, "shorter": ~skips}
    pair_stats = pairs.groupBy(_NODE_PAIR_KEY).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        *(
            F.min(when(condition, sort_key)).alias(f"best_{name}")
            for name, condition in conditions.items()
        ),
    )
    matched = pairs.join(
        pair_stats.where(col("skipping") + col("shorter") > 1), _NODE_PAIR_KEY
    )
    num_substitutions = when(skips, col("skipping") - 1).otherwise(0)
    num_indels = when(shortens, col("shorter")).when(~skips, col("longer")).otherwise(0)
    best_indel = when(shortens, col("best_shorter")).when(~skips, col("best_longer"))
    best = least(when(skips, col("best_skipping")), best_indel)
    return matched.groupBy("word_id").agg(
        F.sum(num_substitutions + num_indels).alias("n_near"), F.min(best).alias("best")
    )


def _resolve_roots(forms: DataFrame, ratio: float, max_count_ratio: float) -> DataFrame:
    """Find the ``root_id`` at the end of each chain of forms using pointer jumping.

    Counts grow by a factor of at least ``ratio`` at each step of a chain, so their range bounds the number of jumps.
    """
    roots = forms.select("word_id", col("form_id").alias("root_id"))
    covered_ratio = ratio
    while covered_ratio * ratio <= max_count_ratio * (1 + 1e-9):
        joined = lookup(roots, roots.toDF("root_id", "further"), "root_id", "left")
        roots = materialize_table(
            joined.select("word_id", coalesce("further", "root_id").alias("root_id")),
            "roots",
        )
        covered_ratio *= covered_ratio
    return roots


def group_variants(
    vocabulary: DataFrame, ratio: float = 10, block_words: int = 50_000
) -> DataFrame:
    """Map each ``word`` in a ``vocabulary`` with counts ``n`` to its more common spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and ``n_near`` counts a
    word's neighbours. Its ``form`` is the most frequent neighbour, with ties broken by code-point order, provided that
    neighbour's count ``form_n`` is at least ``ratio`` times its own; otherwise both are null. ``root`` is the last word
    in the chain of forms and identifies the group. ``block_words`` is the number of words per trie block.

    Null words, empty words and rows without a positive count are dropped. Counts of duplicate words are summed. An
    empty vocabulary produces no rows.
    """
    if ratio <= 1:
        raise ValueError(
            "The ratio must be above 1, or two words could be each other's form."
        )
    valid_words = vocabulary.where((col("word") != "") & (col("n") > 0))
    counts, metrics = materialize_with_metrics(
        valid_words.groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
        .hint("rebalance"),
        "vocabulary",
        words=count("*"),
        longest=zero_if_null(F.max(length("word"))),
        widest_ratio=zero_if_null(F.max("n") / F.min("n")),
    )
    words = with_row_number(counts, ["word"], "word_id", start=0)
    pairs = materialize_table(
        _build_node_pairs(words, metrics["words"], metrics["longest"], block_words),
        "pairs",
    )

    best_count = -col("best.rarity")
    has_form = best_count >= col("n") * ratio
    form_columns = {
        "form_id": when(has_form, col("best.word_id")),
        "form_n": when(has_form, best_count),
    }
    word_forms = materialize_table(
        words.join(_summarize_neighbours(pairs), "word_id", "left")
        .withColumns(form_columns)
        .drop("best"),
        "near",
    )
    grouped = word_forms.join(
        _resolve_roots(
            word_forms.where(isnotnull("form_id")), ratio, metrics["widest_ratio"]
        ),
        "word_id",
        "left",
    )
    for name in ("form", "root"):
        grouped = lookup(
            grouped,
            words.select("word_id", "word").toDF(f"{name}_id", name),
            f"{name}_id",
            "left",
        )
    root = coalesce("root", "word").alias("root")
    return grouped.select(
        "word", "form", root, "n", zero_if_null("n_near").alias("n_near"), "form_n"
    )


def find_spelling_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: float = 10
) -> DataFrame:
    """Run :func:`group_variants` on the long, recurring words in ``docs``. Short words too often match by chance."""
    return group_variants(
        count_words(extract_words(docs, min_length), min_length, min_count), ratio
    )
