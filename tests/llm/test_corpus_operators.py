"""The corpus operators against plain computations of the same results. All texts are made up."""

import collections
import re
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodflow.llm import near_duplicates as minhash
from moodflow.llm import packing, simple8b
from moodflow.llm.components import connected_components
from moodflow.llm.language import fit_languages, keep_known_languages, predict_language
from moodflow.llm.license_scan import NOTICES, VARIANTS, scan_licenses
from moodflow.llm.mixing import mix, thin_out
from moodflow.llm.near_duplicates import drop_near_duplicates, near_duplicates
from moodflow.llm.nearest import nearest_neighbours
from moodflow.llm.packing import pack, sequences
from moodflow.llm.personal_data import find_personal_data, fit_redactor, redact
from moodflow.llm.quality import binomial_tail, rate_quality
from moodflow.llm.separator_scan import count_tokens, write_flat_files
from moodflow.llm.shingles import shingle_set
from moodflow.llm.token_store import read_tokens, write_tokens
from moodflow.llm.tokens import encoder, tokenizer_path
from moodflow.sources.storage import materialize, new_work_dir
from tests.conftest import data_dir

TOKENIZER = tokenizer_path("word_bpe_49k.json")
RNG = np.random.default_rng(3)
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ran", "vel", "sot", "pim") for c in ("e", "or", "us", "ing")]
PROSE = " ".join(RNG.choice(WORDS, 400))
#: Nulls, no words, ties, repeated rows, a long text, and columns that operators might use themselves.
ODD = [
    (1, PROSE, "aa"), (1, PROSE, "aa"), (2, PROSE + " tail", "aa"), (3, None, "aa"), (4, "", None), (None, PROSE, "aa"),
    (5, " \n\t ", "bb"), (6, "É ñ 中文 <|endoftext|> a@b.cd", "bb"), (7, "word " * 30_000, "bb"), (8, "7 " * 5_000, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, 0, "x", 1) for r in ODD], "doc_id long, text string, lang string, row int, spans string, domain int")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, "good"), (7, 0, "plain"), (7, 0, "plain"), (None, 1, "good")], "doc_id long, quality int, domain string")


def _docs(spark, name="sf0.001"):
    return spark.read.parquet(f"{data_dir(name)}/documents.parquet")


def test_every_operator_takes_odd_and_empty_tables(spark, odd, labels):
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        model = fit_languages(docs)
        assert predict_language(docs, model).count() == n
        assert keep_known_languages(docs, model).columns == docs.columns
        assert near_duplicates(docs).count() == n
        kept = drop_near_duplicates(docs)
        assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == ([0, 1, 3, 4, 5, 6, 7, 8] if n else [])
        assert redact(docs, fit_redactor(docs)).columns == docs.columns and redact(docs, []).count() == n
        assert scan_licenses(docs).count() == n
        assert rate_quality(docs, labels).count() == n
        assert mix(docs, labels, {"good": 1.0}).count() == n
        assert mix(docs, labels.limit(0), {"good": 1.0}).where("rate = 1").count() == n
        assert thin_out(docs, labels, {"good": 0.5, "plain": 0.5}).columns == docs.columns
        assert pack(docs, TOKENIZER, 2).where("start = 0").count() == n
        folder = new_work_dir(spark, "test-tokens")
        assert read_tokens(materialize(write_tokens(docs, folder, TOKENIZER, 1), "files"), folder).count() == n
        flat = materialize(write_flat_files(docs, folder, TOKENIZER, 49407), "flat")
        assert flat.join(count_tokens(flat, folder, 49407), ["file", "position"]).where("complete").count() == n


def test_words_encode_as_the_tokenizer_does():
    texts = ["It's DON'T 12a3 x×y ªº µ", "<|ENDOFTEXT|> a<|endoftext|>b", "ñ́ ﬁ İI ΣΑΣ\x1cx\x85y\xa0z", "Ünï'Re!!'s", "", PROSE]
    plain = Tokenizer.from_file(TOKENIZER)
    for text in texts:
        assert np.frombuffer(encoder(TOKENIZER)(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=3000))
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    words, blocks, escaped = simple8b.encode(values)
    assert (simple8b.decode(words, escaped) == values).all()
    for k, first in enumerate(blocks):  # each block by itself
        end = blocks[k + 1] if k + 1 < len(blocks) else None
        part = values[k * simple8b.BLOCK:(k + 1) * simple8b.BLOCK]
        assert (simple8b.decode(words[first:end], escaped) == part).all()


def test_token_files_hold_all_ids_in_order(spark):
    rows, start = _docs(spark).select("doc_id", "text").orderBy("doc_id").collect(), 0
    folder = new_work_dir(spark, "test-tokens")
    stored = {r.doc_id: r for r in read_tokens(materialize(write_tokens(_docs(spark), folder, TOKENIZER, 1), "files"), folder).collect()}
    for doc_id, text in rows:
        ids = encoder(TOKENIZER)((text or "").encode()) + b"\x01\0\0\0"
        assert (stored[doc_id].start, stored[doc_id].n_tokens, stored[doc_id].ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_separators_are_found_across_blocks(spark):
    folder = new_work_dir(spark, "test-flat")
    docs = spark.createDataFrame([(k, "a " * n) for k, n in enumerate([0, 1, 7, 30, 0, 8, 3])], "doc_id long, text string").coalesce(2)
    written = materialize(write_flat_files(docs, folder, TOKENIZER, 49407), "flat")
    for block in (3, 8, 1000):
        found = written.join(count_tokens(written, folder, 49407, block=block), ["file", "position"])
        assert sorted((r.doc_id, r.n_tokens) for r in found.collect()) == list(enumerate([0, 1, 7, 30, 0, 8, 3]))
        assert found.where("not complete").count() == 0


def test_many_small_files_are_read_by_many_tasks(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(50)], "doc_id long, text string").repartition(50)
    folder = new_work_dir(spark, "test-many")
    flat = materialize(write_flat_files(docs, folder, TOKENIZER, 49407), "flat")
    stored = materialize(write_tokens(docs.repartitionByRange(50, "doc_id"), folder, TOKENIZER, 1), "files")
    stored = stored.unionByName(materialize(write_tokens(docs, folder, TOKENIZER, 1), "files"))
    for read in (count_tokens(flat, folder, 49407), read_tokens(stored, folder)):
        assert read.select(F.spark_partition_id()).distinct().count() > 1


def test_ids_that_need_more_bytes_are_refused(spark, odd):
    with pytest.raises(ValueError, match="don't fit"):
        write_flat_files(odd, new_work_dir(spark, "test-width"), TOKENIZER, 255, width=1)


@pytest.mark.parametrize("broadcast_rows", [packing.BROADCAST_ROWS, 0])
def test_packing_places_every_token_once(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(packing, "BROADCAST_ROWS", broadcast_rows)
    pieces = pack(_docs(spark), TOKENIZER, 2, capacity=512, with_ids=True)
    found = collections.defaultdict(list)
    for p in pieces.collect():
        assert len(p.ids) == p.length and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
        found[p.doc_id].append((p.start, p.ids))
    for doc_id, text in _docs(spark).select("doc_id", "text").collect():
        whole = [i for _, ids in sorted(found[doc_id]) for i in ids]
        assert whole == np.frombuffer(encoder(TOKENIZER)((text or "").encode()), "<u4").tolist() + [2]
    lengths = [len(r.ids) for r in sequences(pieces).collect()]
    assert max(lengths) <= 512 and sum(lengths) > 0.98 * 512 * len(lengths)


@pytest.mark.parametrize("block", [minhash.BLOCK, 3])
def test_near_duplicates_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts = []
    for group in range(12):  # chains of ever more changed copies
        words = list(RNG.choice(WORDS, 150))
        for _ in range(12):
            words[RNG.integers(150)] = f"new{RNG.integers(10**6)}"
            texts.append(" ".join(words))
    sets = [set(shingle_set(t.encode()).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates(docs, 85).collect()}
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]


def test_pages_of_one_template_are_not_compared(spark):
    template, rng = list(RNG.choice(WORDS, 150)), np.random.default_rng(8)
    sets = [(k, shingle_set(" ".join(template + [f"own{n}" for n in rng.integers(10**9, size=60)]).encode()).view(np.int64).tolist())
            for k in range(1500)]
    sets += [(k + 1500, sets[k][1][:-2]) for k in range(5)]  # five pages have a near copy
    sets = spark.createDataFrame(sets, "id long, shingles array<long>")
    members = sets.where("id > 0").selectExpr("0L hub", "id", "false linked")
    left = minhash._may_link(members, sets.selectExpr("id", "size(shingles) n"), sets, 80)
    assert sorted(r.id for r in left.collect()) == [1, 2, 3, 4, *range(1501, 1505)]


def test_rows_without_or_with_repeated_ids_are_kept_by_their_texts(spark):
    other = " ".join(RNG.choice(WORDS, 200))
    rows = [(None, PROSE), (1, other), (1, PROSE), (1, "short text"), (None, "short text"), (1, other), (2, other + " end")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([
        (0, PROSE), (0, "short text"), (1, other), (1, PROSE), (1, "short text")])


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id a", "id - 1 b").union(spark.sql("select 500L a, 501L b"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(200)}, 500: 500, 501: 500}


def test_languages_of_held_out_texts(spark):
    docs = _docs(spark, "sf0.01")
    found = predict_language(docs.where("doc_id % 3 = 1"), fit_languages(docs.where("doc_id % 3 <> 1"))).join(docs, "doc_id")
    rows = found.where("lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97 and np.mean([r.accepted for r in rows]) > 0.99


def test_personal_data_places(spark):
    text = "é😀 a@b.c_d@e.f 1.2.3.4.5 300.1.1.1; 4111 1111 1111 1111, 4111 1111 1111 1112 +1 (269) 555-3296 +12"
    docs = spark.createDataFrame([(text,)], "text string")
    spans = find_personal_data(docs, []).first().strict
    assert [(s.kind, text[s.start:s.end]) for s in spans] == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (269) 555-3296")]
    assert redact(docs, []).first().text == "é😀 [EMAIL][EMAIL] [IP].5 300.1.1.1; [CARD], 4111 1111 1111 1112 [PHONE] +12"


def test_loose_personal_data_is_learned_from_the_corpus(spark):
    # made-up contacts and order numbers; the corpus teaches that numbers in plain text are rarely cards or addresses
    taught = [f"Write to ann{k}@mail{k}.org or call +1 (269) 555-{3000 + k}. Card 4111 1111 1111 1111" for k in range(200)]
    taught += [f"order 4111 1111 1111 {1000 + k} and item 300.{k}.1.1 of list 999.1.{k}.2" for k in range(200)]
    redacted = fit_redactor(spark.createDataFrame([(t,) for t in taught], "text string"))
    texts = {"call (555) 123-4567 now": ["(555) 123-4567"], "mail jane [at] example [dot] com today": ["jane [at] example [dot] com"],
             "mail jane [at] a [dot] b [dot] c [dot] d [dot] e [dot] f [dot] g.": ["jane [at] a [dot] b [dot] c [dot] d [dot] e [dot] f [dot] g"],
             "order 12345678 of 2031-05-02, lot 300.1.1.1": [], "a@b" + ".c" * 50_000 + " end": ["a@b" + ".c" * 50_000]}
    found = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), redacted)
    assert {r.text: [r.text[s.start:s.end] for s in r.spans] for r in found.collect()} == texts


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _is_personal(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits[::-1])) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_against_plain_patterns(spark):
    parts = ["a@b.c", "x.y+z@mail-1.example.org.", "@", ".", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "-", " ",
             "4111-1111-1111-1112", "+1 (269) 555-3296", "+12", "0", "é", "😀", "word", "5500005555555559", "+49 30 1234567", "\n"]
    texts = ["".join(RNG.choice(parts, 12)) for _ in range(400)] + [r.text for r in _docs(spark).collect()]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), []).collect()
    for row in found:
        text = row.text or ""
        spans = [(m.start(), place, m.end(), kind) for place, (kind, pattern) in enumerate(PATTERNS.items())
                 for m in re.finditer(pattern, text) if _is_personal(kind, m[0])]
        assert [tuple(s) for s in row.strict] == sorted(spans), text


def _licenses(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r for r in sorted(scan_licenses(docs, **options).collect(), key=lambda r: r.doc_id)]


def test_license_statements(spark):
    text = "CC-BY. Cc by all rights reserved; released under the fine MIT license. rights reserved"
    row, = _licenses(spark, [text], share=0.5)
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (15, 3, 0, 4, "cc-by,reserved")
    assert "mit" in row.labels.split(",") and row.score == 1.0


def test_licenses_of_a_family_are_told_apart(spark):
    notice = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {notice.format(part): label for part, label in (
        ("", "cc-by"), ("-NonCommercial", "cc-by-nc"), ("-ShareAlike", "cc-by-sa"), ("-NonCommercial-ShareAlike", "cc-by-nc-sa"),
        ("-NonCommercial-NoDerivatives", "cc-by-nc-nd"), ("-NoDerivs", "cc-by-nd"))}
    texts |= {"Licensed under CC BY. CC BY text": "cc-by", "licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
              "under the terms of the GNU Lesser General Public License": "gpl,lgpl", "Licensed under the Apache License, Version 1.1": "",
              "under the terms of the GNU General Public License": "gpl", "Released under the BSD license": "",
              "Licensed under the Apache License, Version 2.0": "apache-2.0", "the work of a commons, licensed by none": ""}
    assert [r.labels for r in _licenses(spark, texts)] == list(texts.values())


def test_licenses_in_a_long_text_take_time_by_its_length(spark):
    text = "licensed under CC BY-NC " + "commercial word " * 20_000
    began = time.monotonic()
    row, = _licenses(spark, [text])
    assert (row.n_words, row.labels) == (40_005, "cc-by,cc-by-nc")
    assert time.monotonic() - began < 30  # over a minute if every word goes through the whole text


def test_changed_notices_against_all_diagonals(spark):
    words = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    notices = {n: label for n, label in NOTICES.items() if label not in VARIANTS}
    texts = []
    for notice in notices:  # words changed, added, left out and repeated
        for _ in range(12):
            text = [*RNG.choice(WORDS, 5), *notice.split(), *RNG.choice(WORDS, 5), *notice.split()[:4]]
            for _ in range(RNG.integers(5)):
                k = int(RNG.integers(len(text)))
                text[k:k + int(RNG.integers(2))] = [str(RNG.choice(WORDS + [text[k - 1]]))] * int(RNG.integers(2))
            texts.append(" ".join(text))
    for text, row in zip(texts, _licenses(spark, texts, phrases={"no such phrase": "none"}, notices=notices)):
        best, labels, have = 0.0, set(), words(text)
        for notice, label in notices.items():
            wanted = words(notice)
            votes = {(at - k, k) for at in range(len(have) - 1) for k in range(len(wanted) - 1) if have[at:at + 2] == wanted[k:k + 2]}
            for start, _ in votes:
                share = len({k for other, k in votes if abs(other - start) <= 2}) / (len(wanted) - 1)
                if share >= 0.8:
                    best, labels = max(best, share), labels | {label}
        assert (row.labels, row.score) == (",".join(sorted(labels)), pytest.approx(best)), text


def test_quality_measures_and_bound(spark, labels):
    texts = [PROSE, "a b c a b c a b", "x\ny\nx\n\n", "# $ %", "a b a b a"]
    docs = spark.createDataFrame([(k, t, "aa") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    for row in rate_quality(docs, labels).collect():
        words = texts[row.doc_id].split()
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + i for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for i in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", texts[row.doc_id]))
    assert binomial_tail(10, 0, 0.1) == pytest.approx(0.9**10)
    assert binomial_tail(20, 1, 0.1) == pytest.approx(0.9**20 + 20 * 0.1 * 0.9**19)


def test_quality_cutoffs_with_few_labels(spark):
    rng, rows = np.random.default_rng(5), []
    for k in range(900):  # made-up texts: every tenth is full of symbols, and the last language has few labels
        words = " ".join(rng.choice(WORDS, 80))
        rows.append((k, words.replace("a", "#") if k % 10 == 0 else words, "aa" if k < 600 else "bb" if k < 890 else "cc", int(k % 10 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    for labels in (docs, docs.where("doc_id < 350")):
        rated = rate_quality(docs.drop("quality"), labels.select("doc_id", "quality")).collect()
        assert {r.doc_id for r in rated if not r.kept} == {*range(0, 900, 10)}
        assert not any(r.base_failed for r in rated)


def test_nearest_against_all_pairs(spark):
    points = np.vstack([RNG.normal(size=(400, 16)), np.ones((30, 16))])  # with a group of equal vectors
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id % 20 = 0")
    found = nearest_neighbours(vectors, queries.union(queries)).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 430, 20):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(430), far)) if k != query][:10]
        hits += len({*best} & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.95 * 10 * 22 and len(found) == 220


def test_mixing_reaches_its_targets(spark):
    texts = [(k, PROSE + (" !!! zork" if k % 4 == 0 else ""), "loud" if k % 4 == 0 else "calm") for k in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, domain string")
    rows = mix(docs, docs.where("doc_id < 120"), {"loud": 0.1, "calm": 0.9}).collect()
    tokens = collections.Counter()
    for r in rows:
        for domain, share in r.domains.items():
            tokens[domain] += r.n_tokens * r.rate * share
    assert tokens["loud"] / sum(tokens.values()) == pytest.approx(0.1, abs=0.01)


def test_thinning_holds_limits_and_keeps_the_rest(spark):
    for every, loud in ((2, 0.1), (20, 0.05)):  # half of the texts are loud, or fewer than allowed
        texts = [(k, PROSE + (" !!! zork" if k % every == 0 else ""), "loud" if k % every == 0 else "calm") for k in range(4000)]
        docs = spark.createDataFrame(texts, "doc_id long, text string, domain string")
        kept = collections.Counter(r.domain for r in thin_out(docs, docs.where("doc_id < 1000"), {"loud": 0.1}).collect())
        assert kept["calm"] == 4000 - 4000 // every
        assert kept["loud"] / sum(kept.values()) == pytest.approx(loud, abs=0.015)


def test_digits_and_unspaced_scripts_count_as_tokens(spark, labels):
    texts = {"4 8 15 16 23 42 2026": 14, "今天天气很好我们一起去公园散步吧朋友": 18, "Été 2026: ひらがな, ไทย!?": 15, "It's fine...": 5, "": 0, None: 0}
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in mix(docs, labels.limit(0), {}).collect()} == dict(enumerate(texts.values()))
