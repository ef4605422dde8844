"""Personal data in texts: strict patterns, and boosted trees over the candidates of looser ones.

Generators propose spans, which may overlap. Those that fulfil the strict rule of their kind are
always taken. Looser candidates are judged by boosted trees, which learn from the corpus itself to
tell spans that fulfil a rule from numbers that break it, by their format and the text around them.
The threshold is calibrated so that few of those numbers would pass.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
#: (kind, strict, pattern). A match can only begin where a run of its characters does or where the
#: last match ended, which finds the same spans as trying every place, in linear time.
GENERATORS = (
    ("email", True, rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", True, r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", True, r"[0-9][0-9 -]*[0-9]"),
    ("phone", True, r"\+[0-9][ ().0-9-]+[0-9]"),
    ("email", False, rf"(?<![{_LOCAL}])[{_LOCAL}]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++"),
    ("phone", False, r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9.-])"),
)
#: Spaces and dashes that do not join two digits: they end a card number.
_LONE = r"[ -](?![0-9])|(?<![0-9])[ -]"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "length(translate(c.value, ' ().-+', ''))"
#: What a strict span of each kind must fulfil.
RULES = {
    "email": "true",
    "ip": rf"c.value rlike r'^{_OCTET}([.]{_OCTET}){{3}}$'",
    "card": f"{_DIGITS} between 12 and 19 and luhn_check(translate(c.value, ' -', ''))",
    "phone": f"{_DIGITS} between 9 and 15",
}
#: What the trees look at: the format of a candidate and its context.
FEATURES = (
    "c.value rlike r'@|[(\\[]at'",
    "c.value like '+%'",
    "c.value like '%(%'",
    "c.value rlike '[0-9][ ).-]+[0-9]'",
    "c.value rlike '[A-Za-z]'",
    "c.value rlike '[0-9][.][0-9]+[.][0-9]'",
    f"{_DIGITS} >= 9",
    f"{_DIGITS} >= 12",
    f"{_DIGITS} = 16",
    "c.before rlike '[A-Za-z0-9_=/#$]$' or c.after rlike '^[A-Za-z0-9_=/%]'",
    "c.before rlike '(?i)(mail|phone|tel|call|fax|mobile|contact|card|reach)[^.]*$'",
)
_SPAN = "struct<start:int,place:int,end:int,kind:string,strict:boolean,value:string,before:string,after:string>"


def _candidates(docs: DataFrame, generators: tuple = GENERATORS) -> DataFrame:
    """Add ``_spans``: every candidate with its place, whether it fulfils its rule, and its features as bits."""
    # texts without a digit or an at sign have no candidates
    docs = docs.withColumn("_text", F.expr(r"if(text rlike r'[0-9@]|[(\[]at[)\]]', text, '')"))
    docs = docs.withColumn("_joined", F.regexp_replace("_text", _LONE, "\x01"))
    for i, (kind, strict, pattern) in enumerate(generators):
        source = "_joined" if kind == "card" else "_text"
        docs = docs.withColumns({"_gaps": F.split(source, pattern, -1),
                                 "_hits": F.regexp_extract_all(source, F.lit(pattern), F.lit(0))})
        # places are running totals of the texts between and in matches; shorter numbers are no cards
        docs = docs.withColumn(f"_{i}", F.expr(f"""
            if(size(_hits) = 0, cast(array() as array<{_SPAN}>), aggregate(sequence(0, size(_hits) - 1),
                struct(0 at, cast(array() as array<{_SPAN}>) spans),
                (a, k) -> struct(a.at + length(_gaps[k]) + length(_hits[k]) at,
                    if({f"length(_hits[k]) < 12" if kind == "card" else "false"}, a.spans, concat(a.spans, array(struct(
                        a.at + length(_gaps[k]) as start, {KINDS.index(kind)} as place,
                        a.at + length(_gaps[k]) + length(_hits[k]) as end, '{kind}' as kind, {strict} as strict,
                        _hits[k] as value, right(_gaps[k], 24) as before, left(_gaps[k + 1], 1) as after)))) spans),
                a -> a.spans))"""))
    every = ", ".join(f"_{i}" for i in range(len(generators)))
    rule = " ".join(f"when c.strict and c.kind = '{kind}' then {rule}" for kind, rule in RULES.items())
    bits = " + ".join(f"if({feature}, {1 << i}, 0)" for i, feature in enumerate(FEATURES))
    docs = docs.withColumn("_spans", F.expr(
        f"transform(concat({every}), c -> struct(c.start, c.place, c.end, c.kind, case {rule} end as valid, {bits} as bits))"))
    return docs.drop("_text", "_joined", "_gaps", "_hits", *(f"_{i}" for i in range(len(generators))))


def _boost(rows: list[tuple[int, bool, int]], rounds: int = 30, rate: float = 0.3) -> list[float]:
    """Scores of all feature bits, from trees of depth two boosted on (bits, valid, count) rows."""
    scores = [0.0] * (1 << len(FEATURES))

    def split(part: list[tuple[int, float, float]], depth: int):
        """A tree over (bits, gradient, weight) rows: a leaf's value, or (feature, without, with)."""
        total = lambda rows: (sum(g for _, g, _ in rows), sum(w for _, _, w in rows) + 1.0)
        gain = lambda rows: total(rows)[0] ** 2 / total(rows)[1]
        if depth:
            sides = [([r for r in part if not r[0] >> f & 1], [r for r in part if r[0] >> f & 1]) for f in range(len(FEATURES))]
            best = max(range(len(sides)), key=lambda f: gain(sides[f][0]) + gain(sides[f][1]))
            if all(sides[best]):
                return best, *(split(side, depth - 1) for side in sides[best])
        return total(part)[0] / total(part)[1]

    for _ in range(rounds):
        part = []
        for bits, valid, count in rows:
            chance = 1 / (1 + exp(-scores[bits]))
            part.append((bits, count * (valid - chance), count * chance * (1 - chance)))
        tree = split(part, 2)
        for bits in range(len(scores)):
            leaf = tree
            while isinstance(leaf, tuple):
                leaf = leaf[1 + (bits >> leaf[0] & 1)]
            scores[bits] += rate * max(-4.0, min(4.0, leaf))
    return scores


def fit_redactor(docs: DataFrame, passing: float = 0.01) -> list[int]:
    """The feature bits of loose candidates that are to be redacted, learned from all of ``docs``.

    At most a share of ``passing`` of the spans that break their kind's rule score as high. Without
    such spans, or without any that fulfil one, no loose candidate is taken.
    """
    # an outer generator, as Spark would search texts once more to leave out those without spans
    spans = _candidates(docs.select("text")).select(F.expr("inline_outer(_spans)")).where("valid is not null")
    counts = spans.groupBy("bits", "valid").count().collect()  # at most two rows for each set of features
    rows = [tuple(r) for r in counts]
    broken = sum(n for _, valid, n in rows if not valid)
    if not broken or broken == sum(n for *_, n in rows):
        return []
    scores = _boost(rows)
    least, passed = 0.0, 0
    for bits, _, n in sorted((r for r in rows if not r[1]), key=lambda r: -scores[r[0]]):
        passed += n
        if passed > passing * broken:
            least = max(least, scores[bits])
            break
    return [bits for bits, score in enumerate(scores) if score > least]


def find_personal_data(docs: DataFrame, redacted: list[int]) -> DataFrame:
    """Add ``strict`` and ``spans`` to ``docs``: arrays of (start, place, end, kind), ordered by start.

    ``strict`` has the spans that fulfil their kind's rule, ``spans`` also the loose candidates with
    ``redacted`` feature bits that overlap none of them. Places are counted in code points, from 0;
    ends are exclusive. A null text has no spans. Other columns are kept.
    """
    docs = _candidates(docs, GENERATORS if redacted else tuple(g for g in GENERATORS if g[1]))
    short = "struct(c.start, c.place, c.end, c.kind)"
    docs = docs.withColumn("strict", F.expr(f"array_sort(transform(filter(_spans, c -> c.valid), c -> {short}))"))
    chosen = f"array({', '.join(map(str, redacted))})" if redacted else "cast(array() as array<int>)"
    loose = f"""filter(_spans, c -> c.valid is null and array_contains({chosen}, c.bits)
                       and not exists(strict, s -> s.start < c.end and c.start < s.end))"""
    docs = docs.withColumn("spans", F.expr(f"array_sort(concat(strict, transform({loose}, c -> {short})))"))
    return docs.withColumns({c: F.coalesce(c, F.expr("cast(array() as array<struct<start:int,place:int,end:int,kind:string>>)"))
                             for c in ("strict", "spans")}).drop("_spans")


def redact(docs: DataFrame, redacted: list[int]) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; nothing else changes."""
    found = find_personal_data(docs.select(F.struct("*").alias("row"), "text"), redacted)
    text = F.expr("""if(size(spans) = 0, text, aggregate(spans, struct(0 at, cast(array() as array<string>) parts),
        (a, s) -> if(s.start < a.at, struct(greatest(a.at, s.end) at, a.parts parts), struct(s.end at,
            concat(a.parts, array(substring(text, a.at + 1, s.start - a.at), concat('[', upper(s.kind), ']'))) parts)),
        a -> concat(array_join(a.parts, ''), substring(text, a.at + 1))))""")
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
