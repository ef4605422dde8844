"""Mix a corpus to target weights of domains that documents belong to only in part.

A naive Bayes classifier, learned from a labelled table, gives each document a probability for each
domain. Rates, by which documents are to be repeated or thinned out, are then fitted by projected
gradient descent so that the domains' expected tokens match the targets in the least-squares sense.
Where no document may be repeated, rates between 0 and 1 hold single domains below limits instead.
"""

from __future__ import annotations

import warnings
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.sources.storage import materialize

#: Words, and runs of punctuation marks, of a lower-cased text; white space and digits are left out.
TERMS = r"[a-z\x{80}-\x{10FFFF}]++|\p{Punct}++"
#: Characters of scripts that put no spaces between words (South-East Asian ones, Tibetan, Chinese and Japanese).
UNSPACED = [
    (0xE00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x1AAF), (0x2E80, 0x312F), (0x31A0, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAA7F),
    (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF),
]


def _ranges(pairs: list[tuple[int, int]]) -> str:
    return "".join(rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in pairs)


_SPACED = list(zip([0x80] + [last + 1 for _, last in UNSPACED], [first - 1 for first, _ in UNSPACED] + [0x10FFFF]))
#: What counts as a token: words, runs of punctuation marks, and each digit or character of ``UNSPACED``.
TOKENS = rf"[a-zA-Z{_ranges(_SPACED)}]++|\p{{Punct}}++|[0-9{_ranges(UNSPACED)}]"
#: Finds every text with a character of ``UNSPACED``, and some others.
MAY_BE_UNSPACED = r"[\x{E00}-\x{1FFF}\x{2E80}-\x{10FFFF}]"
#: Stands for a text most of whose words are repeats: fewer than one in eight is new.
REPEATED = "(repeated words)"
#: A telling term occurs in at least this part of a domain's texts, but in less of another's, by this factor.
COMMON, TELLING = 0.01, 4.0
#: Probabilities are multiples of one over this, so that a corpus has few different ones.
STEPS = 50


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERMS), F.lit(0))


def _marks(terms: str) -> Column:
    """The distinct terms of a text, and ``REPEATED`` if it is."""
    distinct = F.array_distinct(terms)
    return F.when(F.size(distinct) * 8 < F.size(terms), F.array_append(distinct, F.lit(REPEATED))).otherwise(distinct)


def fit_domains(docs: DataFrame, labels: DataFrame, per_domain: int = 2000, n_terms: int = 200) -> tuple[dict, dict]:
    """Learn which terms tell domains apart, from ``labels`` (doc_id, domain): (priors, terms).

    Counts in how many texts of each domain a term occurs, over a sample of about ``per_domain``
    labelled texts of each, chosen by a hash of the doc_id, and keeps the ``n_terms`` most telling
    terms. Both results hold logarithms: ``priors`` of each domain with none of the
    terms present, ``terms`` what a term adds to each domain. Without
    labelled texts both are empty.
    """
    labels = labels.select("doc_id", "domain").dropna().distinct()
    sizes = {r["domain"]: r["count"] for r in labels.groupBy("domain").count().collect()}
    if not sizes:
        return {}, {}
    part = F.create_map(*(F.lit(x) for d, n in sizes.items() for x in (d, min(1.0, per_domain / n))))
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    few = F.broadcast(labels.where(place < part[F.col("domain")]))  # about ``per_domain`` rows of each domain
    sample = docs.select("doc_id", "text").join(few, "doc_id")
    sample = sample.select("domain", _terms(F.col("text")).alias("terms"))
    sample = sample.select("domain", F.explode(F.array_append(_marks("terms"), F.lit(""))).alias("term"))
    domains = sorted(sizes)
    counts = sample.groupBy("term").agg(*(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)))
    counts = materialize(counts, "domain-terms")
    texts = counts.where("term = ''").first()  # every text has the empty term
    if not texts:
        return {}, {}
    drawn = [max(1, n) for n in texts[1:]]
    chance = [(F.col(f"n{i}") + 0.5) / (n + 1.0) for i, n in enumerate(drawn)]
    most, least = (F.greatest(*chance), F.least(*chance)) if len(domains) > 1 else (chance[0], chance[0])
    rows = counts.where(F.col("term") != "").where((most >= COMMON) & (least < COMMON) & (most >= TELLING * least))
    rows = rows.select("term", *(c.alias(f"c{i}") for i, c in enumerate(chance)), (most * F.log(most / least)).alias("weight"))
    rows = rows.orderBy(F.desc("weight"), "term").limit(n_terms).collect()
    whole = sum(sizes.values())
    priors = {d: log(sizes[d] / whole) + sum(log(1 - r[i + 1]) for r in rows) for i, d in enumerate(domains)}
    return priors, {r["term"]: [log(r[i + 1] / (1 - r[i + 1])) for i in range(len(domains))] for r in rows}


def with_shares(docs: DataFrame, priors: dict, terms: dict) -> DataFrame:
    """Add ``n_tokens``, how many ``TOKENS`` a text has, and ``shares``, its probability for each domain."""
    domains = sorted(priors)
    known = F.array_intersect(_marks("_terms"), F.array(*map(F.lit, terms)).cast("array<string>"))
    found = docs.withColumn("_terms", _terms(F.col("text").cast("string"))).withColumn("_known", known)
    adds = F.create_map(*(x for t, w in terms.items() for x in (F.lit(t), F.array(*map(F.lit, w))))) if terms else None
    start = F.array(*(F.lit(priors[d]) for d in domains)).cast("array<double>")
    logs = F.aggregate("_known", start, lambda total, t: F.zip_with(total, adds[t], lambda a, b: a + b)) if terms else start
    found = found.withColumn("_logs", logs).withColumn("_odds", F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs"))))
    found = found.withColumn("_sum", F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b))
    shares = F.transform("_odds", lambda x: F.round(x / F.col("_sum") * STEPS) / STEPS)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # without unspaced characters, the terms and digits are all the tokens
    n_tokens = F.when(text.rlike(MAY_BE_UNSPACED), F.regexp_count(text, F.lit(TOKENS))).otherwise(
        F.size("_terms") + F.regexp_count(text, F.lit("[0-9]")))
    return found.select(*docs.columns, n_tokens.cast("long").alias("n_tokens"), shares.alias("shares"))


def fit_rates(shares: DataFrame, targets: dict[str, float], domains: list[str], passes: int = 40,
              close: float = 0.002) -> list[float]:
    """The correction of each domain: a document's rate is 1 less its shares of them, but at least 0.

    Each pass sums the domains' expected tokens at the current rates and moves the corrections by how
    far they are off, in parts of what the domain has at rate 1. It stops when all are within
    ``close`` of the corpus's tokens, or after ``passes`` with a warning. Documents of equal shares are summed
    beforehand. ``targets`` are weights of the corpus's present number of tokens.
    """
    groups = materialize(shares.groupBy("shares").agg(F.sum("n_tokens").alias("n")), "domain-tokens")
    fixes = [0.0] * len(domains)
    have = None
    total = sum(targets.get(d, 0.0) for d in domains) or 1.0
    for _ in range(passes):
        now = _domain_tokens(groups, _rate(fixes), len(domains))
        have = have or now
        off = [x - targets.get(d, 0.0) / total * sum(have) for x, d in zip(now, domains)]
        if max(map(abs, off), default=0.0) <= close * sum(have):
            break
        fixes = [f + x / h if h else f for f, x, h in zip(fixes, off, have)]
    else:
        warnings.warn(f"after {passes} passes, domains are still off their targets by up to {max(map(abs, off)):.0f} tokens")
    return fixes


def fit_limits(shares: DataFrame, limits: dict[str, float], domains: list[str], passes: int = 100,
               close: float = 0.0005) -> Column:
    """A rate from 0 to 1 for each document, so that every domain keeps to its limit.

    A document's rate is 1 less corrections of those of its shares that are above their domains'
    limits, so that documents within the limits have rate 1. The corrections are fitted until each
    domain has at most its part of the tokens that remain, and no less if it was thinned out, to
    within ``close`` of them, or for ``passes`` and then with a warning. A domain that isn't in ``limits`` has none. If all
    have limits that sum to less than 1, these are scaled up to 1.
    """
    groups = materialize(shares.groupBy("shares").agg(F.sum("n_tokens").alias("n")), "domain-tokens")
    whole = min(1.0, sum(limits.get(d, 1.0) for d in domains)) or 1.0
    parts = [limits.get(d, 1.0) / whole for d in domains]
    fixes = [0.0] * len(domains)
    have = None
    for _ in range(passes):
        now = _domain_tokens(groups, _rate(fixes, parts), len(domains))
        have = have or now
        off = [x - part * sum(now) for x, part in zip(now, parts)]
        if all(x <= close * sum(now) and (f == 0 or -x <= close * sum(now)) for x, f in zip(off, fixes)):
            break
        fixes = [max(0.0, f + x / h) if h else f for f, x, h in zip(fixes, off, have)]
    else:
        warnings.warn(f"after {passes} passes, domains are still off their limits by up to {max(map(abs, off)):.0f} tokens")
    return _rate(fixes, parts)


def _domain_tokens(groups: DataFrame, rate: Column, n_domains: int) -> list[float]:
    """The expected tokens of each domain, from the tokens ``n`` of all documents of equal shares."""
    sums = [F.sum(F.col("n") * rate * F.get("shares", F.lit(i))) for i in range(n_domains)]
    return [x or 0.0 for x in groups.agg(*sums).first()]


def _rate(fixes: list[float], free: list[float] | None = None) -> Column:
    """1 less what each share, as far as it is above its part of ``free``, is corrected by; at least 0."""
    over = [F.get("shares", F.lit(i)) for i in range(len(fixes))]
    if free:
        over = [F.greatest(F.lit(0.0), share - part) for share, part in zip(over, free)]
    return F.greatest(F.lit(0.0), 1 - sum((share * f for share, f in zip(over, fixes)), F.lit(0.0)))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Fit a rate for every document of ``docs`` (doc_id, text) so that its domains match ``targets``.

    ``labels`` has (doc_id, domain) for some documents. Returns one row per row: doc_id, n_tokens,
    domains (a map from domain to probability) and rate, the number of times that the document
    should occur on average. A domain without a target is to have none. A null text has no tokens
    and is judged as one without any term. Without labels, no document has a domain and all have
    rate 1.
    """
    priors, terms = fit_domains(docs, labels)
    domains = sorted(priors)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shares = materialize(with_shares(docs, priors, terms).drop("text"), "domain-shares")
    if not domains:
        return shares.select("doc_id", "n_tokens", F.expr("cast(map() as map<string,double>) domains"), F.lit(1.0).alias("rate"))
    fixes = fit_rates(shares, targets, domains)
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("shares"))
    return shares.select("doc_id", "n_tokens", named.alias("domains"), _rate(fixes).alias("rate"))


def thin_out(docs: DataFrame, labels: DataFrame, limits: dict[str, float]) -> DataFrame:
    """Drop rows of ``docs`` until each domain of ``limits`` has at most that part of the tokens that remain.

    Rows are kept once, with all their columns. Those that belong to a limited domain by no more than
    its limit are all kept. Which of the others are kept depends on a hash of their doc_id, so that
    the parts are met on average.
    """
    priors, terms = fit_domains(docs, labels)
    if not priors:
        return docs
    judged = with_shares(docs.select(F.struct("*").alias("row"), "doc_id", "text"), priors, terms).drop("text")
    judged = materialize(judged, "judged-documents")  # a filter on shares would compute them again for each use
    rate = fit_limits(judged.select("n_tokens", "shares"), limits, sorted(priors))
    place = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    return judged.where((rate >= 1) | (place < rate)).select("row.*")
