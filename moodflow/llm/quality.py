"""Quality rules whose cutoffs come with a guarantee.

Each rule looks at a share, such as that of symbols among the characters, and compares it with the
share that is suspicious for this rule. A text's score is the highest of these ratios. Texts with a
score above a cutoff are rejected. Cutoffs are chosen for each stratum (a language) on documents that
people labelled as good: the strictest for which an exact binomial test shows that less than the
allowed share of good texts is rejected. Strata with too few labels take the cutoff that was tested
on all strata together. The error of all tests together is bounded by ``error``.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.sources.storage import materialize

#: White space between words.
BLANK = r" \t-\r"
#: What the rules look at: a share of the text that a good text has little of.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "marks": "n_marks / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
#: The percentage from which each rule's share is suspicious. It must not be fitted to the labels that test the cutoffs.
SUSPICIOUS = {"symbols": 10, "capitals": 30, "marks": 10, "repeated_lines": 30, "repeated_words": 50}
#: Scores and cutoffs are multiples of one over this; no score is above ``HIGHEST`` of them.
LEVELS, HIGHEST = 100, 1000


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three words that occur twice or more.

    Runs are sorted by hash, with their places in the low bits, so that equal ones are neighbours.
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                       lambda k: F.xxhash64(F.get(words, k), F.get(words, k + 1), F.get(words, k + 2)))
    return F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(runs)


def text_measures(docs: DataFrame) -> DataFrame:
    """Count what the rules need in every whole text; other columns of ``docs`` are kept.

    Adds n_words, word_chars, n_symbols, n_capitals, n_marks, n_lines, n_dup_lines and
    n_repeat_words. A null text, or one without words, has zeros throughout.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(f"[^{BLANK}]+"), F.lit(0)))
    docs = docs.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]")))
    docs = docs.withColumn("_runs", _repeated_words(F.col("_words")))
    # the low bits of a sorted run are its place in the text, the others are those of its hash
    docs = docs.withColumn("_bits", F.length(F.bin(F.size("_runs"))))
    keyed = "transform(_runs, (h, k) -> shiftleft(shiftright(h, _bits), _bits) | k)"
    docs = docs.withColumn("_keyed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(F.expr(keyed))))
    places = """transform(filter(_keyed, (x, k) ->
        shiftright(x, _bits) = shiftright(get(_keyed, k - 1), _bits)
        or shiftright(x, _bits) = shiftright(get(_keyed, k + 1), _bits)), x -> x & (shiftleft(1L, _bits) - 1))"""
    docs = docs.withColumn("_places", F.expr(places))
    covered = "size(array_distinct(flatten(transform(_places, k -> array(k, k + 1, k + 2)))))"
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
        "n_marks": F.regexp_count(text, F.lit("[!?]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.col("_places").isNull(), 0).otherwise(F.expr(covered)),
    }
    return docs.select("*", *(c.cast("long").alias(n) for n, c in counts.items())).drop(
        "_words", "_lines", "_runs", "_bits", "_keyed", "_places")


def binomial_tail(n: int, k: int, p: float) -> float:
    """The exact probability of at most ``k`` successes in ``n`` trials of chance ``p`` (for k <= n * p)."""
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p))
    total = term
    while k and term > total * 1e-12:
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
        total += term
    return total


def choose_cutoffs(good: DataFrame, loss: float = 0.01, error: float = 0.1) -> tuple[dict[str, int], int | None]:
    """The cutoffs of single strata and that of all others, in ``LEVELS``-ths, from measures of good texts.

    ``good`` has the measures and a column ``stratum``. With a probability of 1 - ``error``, no
    stratum with a cutoff of its own loses more than a share of ``loss`` of its good texts, and the
    common cutoff would reject no more than that of the good texts of all strata together. Half of
    the error is for the common cutoff. The other half is split evenly over the largest strata, as
    many as have enough texts for it. With too few texts in all there is no cutoff (None).
    """
    score = F.greatest(*map(_level, RULES))
    found: dict[str, dict[int, int]] = {}
    everything: dict[int, int] = {}
    for stratum, level, n in good.groupBy("stratum", score.alias("level")).count().collect():
        found.setdefault(stratum, {})[level] = n
        everything[level] = everything.get(level, 0) + n
    sizes = sorted(((sum(levels.values()), stratum) for stratum, levels in found.items()), reverse=True)
    own = max((k for k, (n, _) in enumerate(sizes, 1) if (1 - loss) ** n <= error / 2 / k), default=0)
    cutoffs = {stratum: _strictest(found[stratum], loss, error / 2 / own) for _, stratum in sizes[:own]}
    return {s: c for s, c in cutoffs.items() if c is not None}, _strictest(everything, loss, error / 2)


def _strictest(by_level: dict[int, int], loss: float, error: float) -> int | None:
    """The last cutoff that passes, from the loosest on until one fails; this order needs no correction."""
    total, above, best = sum(by_level.values()), 0, None
    for cutoff in range(HIGHEST, -1, -1):
        above += by_level.get(cutoff + 1, 0)
        if not total or above > total * loss or binomial_tail(total, above, loss) > error:
            break
        best = cutoff
    return best


def _level(rule: str) -> Column:
    """The rule's share over its suspicious one in ``LEVELS``-ths, rounded up: it is above a cutoff if this is."""
    part, whole = RULES[rule].split(" / ")
    ratio = f"try_divide({LEVELS * 100} * {part}, {SUSPICIOUS[rule]} * {whole})"
    return F.coalesce(F.expr(f"cast(least(ceil({ratio}), {HIGHEST}) as int)"), F.lit(0))


def rate_quality(docs: DataFrame, labels: DataFrame, loss: float = 0.01, error: float = 0.1) -> DataFrame:
    """Judge every text of ``docs`` (doc_id, text, lang) by rules fitted on ``labels`` (doc_id, quality).

    Returns doc_id, the measures of ``text_measures``, base_failed (fewer than 50 words, or more than
    half of them in repeated runs of three), failed_rules and kept (neither). Each row gives one row.
    A null text fails. Texts without a language are a stratum of their own. With too few labels of
    quality 1 for any cutoff (298 at the default bounds), base_failed alone decides.
    """
    stratum = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), stratum.alias("stratum"))
    measured = materialize(text_measures(measured).drop("text"), "measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs, common = choose_cutoffs(measured.join(good, "doc_id", "left_semi"), loss, error)

    cutoff = F.lit(common).cast("int")
    if cutoffs:
        cutoff = F.coalesce(F.create_map(*(F.lit(x) for pair in cutoffs.items() for x in pair))[F.col("stratum")], cutoff)
    failed = F.array_compact(F.array(*(F.when(_level(rule) > cutoff, F.lit(rule)) for rule in RULES)))
    base = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    rated = measured.withColumn("base_failed", base).withColumn("failed_rules", failed)
    return rated.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
