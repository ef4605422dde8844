"""The jobs over whole tables, and the pipeline, on small made-up tables."""

import collections
import hashlib
import tempfile
import zlib

import numpy as np
import pytest

import corpus_pipeline
from moodflow.llm import queries
from moodflow.llm.tokens import encoder, tokenizer_path

RNG = np.random.default_rng(11)
SPEECH = {"aa": [f"{a}{b}" for a in ("kar", "lom", "mit", "tup", "sel") for b in ("an", "ev", "ot", "im", "us", "or")],
          "bb": [f"{a}{b}" for a in ("zwy", "xho", "qua", "jeb", "vuk") for b in ("icz", "ey", "aa", "ugh", "yk", "oph")]}
#: Made-up contact details.
CONTACT = " mail ann.lee@example.org or 10.20.30.40"
COPIED, NEAR, PRIVATE, SYMBOLS, EMPTY = 3, 4, 5, 900, 901


def prose(lang: str, n: int = 120) -> str:
    return " ".join(RNG.choice(SPEECH[lang], n))


@pytest.fixture(scope="module")
def corpus(spark):
    """(folder of the tables, texts by doc_id)."""
    texts = {k: (prose("aa" if k % 2 else "bb"), "aa" if k % 2 else "bb") for k in range(200)}
    texts[PRIVATE] = (texts[PRIVATE][0] + CONTACT, "aa")
    texts |= {800 + COPIED: texts[COPIED], 800 + NEAR: (texts[NEAR][0] + " end", "bb"), SYMBOLS: ("12 + 34 = 46", None), EMPTY: (None, None)}
    root = tempfile.mkdtemp(prefix="moodflow-corpus-", dir="/tmp")
    docs = [(k, text, lang, "made-up", len(text or "")) for k, (text, lang) in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(k, 1, 0) for k in range(0, 200, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, {k: text for k, (text, _) in texts.items()}


def test_languages_hold_out_a_third(spark, corpus):
    root, texts = corpus
    rows = {r.doc_id: r for r in queries.document_languages(spark, root).collect()}
    assert {k: r.held_out for k, r in rows.items()} == {k: zlib.crc32(str(k).encode()) % 3 == 1 for k in texts}
    assert {k: r.lang_pred for k, r in rows.items() if k < 200} == {k: "aa" if k % 2 else "bb" for k in range(200)}
    assert [(rows[k].lang_pred, rows[k].score) for k in (SYMBOLS, EMPTY)] == [("und", 0.0)] * 2


def test_personal_data_is_listed_by_place(spark, corpus):
    root, texts = corpus
    rows = {r.doc_id: r for r in queries.document_personal_data(spark, root).collect()}
    email, ip = (texts[PRIVATE].index(part) for part in ("ann.lee", "10.20"))
    spans = f"email:{email}:{email + 19},ip:{ip}:{ip + 11}"
    for k, row in rows.items():
        expected = spans if k == PRIVATE else ""
        assert (row.spans, row.base_sha256) == (expected, hashlib.sha256(expected.encode()).hexdigest())
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == ((1, 1, 0, 0) if k == PRIVATE else (0, 0, 0, 0))


@pytest.mark.parametrize("job", [queries.near_duplicate_groups, queries.overlapping_documents])
def test_copies_are_linked(spark, corpus, job):
    root, texts = corpus
    found = {r.doc_id: r.component_id for r in job(spark, root).collect()}
    assert found == {k: k - 800 if k in (800 + COPIED, 800 + NEAR) else k for k in texts}


def test_pipeline_packs_what_its_stages_keep(spark, corpus):
    root, texts = corpus
    pieces = collections.defaultdict(list)
    for p in corpus_pipeline.run(spark, root).collect():
        pieces[p.doc_id].append((p.start, p.ids))
    encode = encoder(tokenizer_path(queries.TOKENIZER))
    for k, found in pieces.items():
        text = texts[k].replace("ann.lee@example.org", "[EMAIL]").replace("10.20.30.40", "[IP]")
        assert [i for _, ids in sorted(found) for i in ids] == np.frombuffer(encode(text.encode()), "<u4").tolist() + [2]
    assert pieces.keys() <= set(range(200))  # neither copies nor texts without a letter
    assert len(pieces) >= 190 and {COPIED, NEAR} <= pieces.keys()
