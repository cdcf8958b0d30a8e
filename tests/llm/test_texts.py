"""Operators on single texts: tokens, packing, personal data, languages and quality."""

from __future__ import annotations

import gc
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from patronage.llm import byte_tokens, language_id, packing, personal_data, quality, token_files
from patronage.llm.common import tokenizer_file
from patronage.llm.word_tokens import WORD_VOCABULARY, WordEncoder

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# Made-up texts for the tests; the columns start and spans clash with names that operators use.
TEXTS = [
    (5, "The cat sat on the mat. It's 12.5 metres, isn't it?", "en"),
    (2, None, "en"),
    (3, "", None),
    (3, "", None),
    (9, "word " * 5000, "en"),
    (None, "İstanbul\u0085é. Σας\x1cb <|endoftext|> 漢字。", None),
    (1, "x" * 30000 + "  \n" + "9" * 400, "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*row, "start", "spans") for row in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, start string, spans string").repartition(3)


@pytest.fixture(scope="module")
def expected_ids():
    """Ids of each text by the library alone, with the end of the document."""
    tokenizer = WordEncoder(tokenizer_file(WORD_VOCABULARY).decode(), 20).tokenizer
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for _, text, _ in TEXTS]


def _crc(ids):
    return zlib.crc32(np.asarray(ids, dtype="<u4").tobytes())


def test_words_encode_as_in_the_whole_text(expected_ids):
    encoder = WordEncoder(tokenizer_file(WORD_VOCABULARY).decode(), max_words=20)
    texts = [text or "" for _, text, _ in TEXTS]
    for _ in range(2):
        ids, lengths = encoder.encode(texts)
        assert lengths.tolist() == [len(x) for x in expected_ids]
        assert ids.tolist() == [i for x in expected_ids for i in x]


def test_spellings_of_a_word_are_encoded_once():
    encoder = WordEncoder(tokenizer_file(WORD_VOCABULARY).decode(), max_words=20)
    text = "Été, été. ÉTÉ! Word word, WORD!"
    ids, _ = encoder.encode([text])
    assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert set(encoder.index) == {"", "été", "word", ",", ".", "!"}


def test_punctuation_after_any_letter_encodes_as_in_the_whole_text():
    encoder = WordEncoder(tokenizer_file(WORD_VOCABULARY).decode(), max_words=100_000)
    # Some letters, such as U+0958, end in a mark once the vocabulary has normalised them.
    letters = [c for c in map(chr, range(1 << 16)) if c.isalpha()]
    texts = [" ".join(f"{c}, A{c}." for c in letters[i : i + 500]) for i in range(0, len(letters), 500)]
    expected = [[*x.ids, 1] for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    ids, lengths = encoder.encode(texts)
    assert lengths.tolist() == list(map(len, expected))
    assert ids.tolist() == [i for x in expected for i in x]


def test_token_files_round_trip(spark, docs, scratch, expected_ids):
    token_files.write_token_files(docs, scratch, tokenizer_file(WORD_VOCABULARY))
    found = [tuple(r) for r in token_files.token_file_index(spark, scratch).orderBy("start").collect()]
    order = sorted(range(len(TEXTS)), key=lambda i: (TEXTS[i][0] is not None, TEXTS[i][0] or 0))
    start, expected = 0, []
    for i in order:
        expected.append((TEXTS[i][0], start, len(expected_ids[i]), _crc(expected_ids[i])))
        start += len(expected_ids[i])
    assert found == expected
    one = token_files.read_token_files(spark, scratch).where("doc_id = 5")
    assert one.first()["ids"] == expected_ids[0]
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,5)]" in one._jdf.queryExecution().toString()


def test_packing_places_every_piece_once(docs, expected_ids):
    rows = packing.pack_documents(docs, tokenizer_file(WORD_VOCABULARY)).collect()
    pieces = [(TEXTS[i][0], at, x[at : at + 4096]) for i, x in enumerate(expected_ids) for at in range(0, len(x), 4096)]
    assert sorted((str(r.doc_id), r.start, r.length, r.ids_crc32) for r in rows) == sorted(
        (str(doc), at, len(ids), _crc(ids)) for doc, at, ids in pieces
    )
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert len(ends) == -(-sum(map(len, expected_ids)) // 4096)


def test_packing_leaves_no_words_in_its_workers(spark, docs):
    own = 12_345  # tells these encoders from those of other tests

    def words_held(batches):
        list(batches)
        held = [len(x.index) - 1 for x in gc.get_objects() if isinstance(x, WordEncoder) and x.max_words == own]
        yield pd.DataFrame({"words": held}, dtype="int64")

    packing.split_documents(docs, tokenizer_file(WORD_VOCABULARY), max_words=own).collect()
    held = [r.words for r in spark.range(0, 16, 1, 16).mapInPandas(words_held, "words long").collect()]
    assert held and not any(held)


def test_configurations_hold_the_whole_histogram():
    demand = np.zeros(101, dtype=np.int64)
    random.seed(3)
    for _ in range(20_000):
        demand[min(100, 1 + int(random.expovariate(1 / 30)))] += 1
    plan = packing.pack_histogram(demand, 100)
    held = np.zeros(101, dtype=np.int64)
    for items, count in plan:
        assert sum(items) <= 100
        for length in items:
            held[length] += count
    assert (held == demand).all()
    assert sum(count for _, count in plan) <= 1.002 * (demand @ np.arange(101)) / 100 + 1
    assert packing.pack_histogram(np.zeros(101, dtype=np.int64), 100) == []


def test_bytes_round_trip_and_long_runs(docs):
    encoding = byte_tokens.byte_encoding(tokenizer_file(byte_tokens.BYTE_RANKS))
    for row in byte_tokens.encode_documents(docs, tokenizer_file(byte_tokens.BYTE_RANKS)).collect():
        text = bytes(row.decoded).decode()
        assert (row.doc_id, text or None) in {(i, t or None) for i, t, _ in TEXTS}
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == encoding.encode_ordinary(text)
    random.seed(1)
    for _ in range(50):
        text = "".join(random.choice("ab é. \n\t'1,漢s") for _ in range(2000))
        assert byte_tokens.encode_text(encoding, text, 40) == encoding.encode_ordinary(text)
    run = " " * 200_000 + "a"  # too long for the library in one call
    assert encoding.decode_bytes(byte_tokens.encode_text(encoding, run)) == run.encode()


def _spans_by_plain_patterns(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [
        ("card", *m.span())
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
        if 12 <= len(digits(m[0])) <= 19 and personal_data.passes_luhn(digits(m[0]))
    ]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_personal_data_equals_plain_patterns():
    random.seed(2)
    for alphabet in ("a1@@..-+0 (9%", "12.5 "):
        for _ in range(5000):
            text = "".join(random.choice(alphabet) for _ in range(random.randint(0, 60)))
            found = [s[:3] for s in personal_data.find_spans(text) if s.kind in personal_data.BASE_KINDS]
            assert found == _spans_by_plain_patterns(text), text


def test_personal_data_is_confirmed_and_masked(spark):
    # Made-up personal data: documented test numbers and reserved addresses.
    text = "Bank account DE89 3704 0044 0532 0130 00, phone 030 1234567, mail a.b@example.com or 4111 1111 1111 1111."
    assert [s.kind for s in personal_data.find_spans(text)] == ["iban", "tel", "email", "card"]
    assert "iban" not in {s.kind for s in personal_data.find_spans(text.replace("DE89", "DE88"))}
    assert "tel" not in {s.kind for s in personal_data.find_spans("Part 030 1234567 fits")}
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, spans string")
    masked = {r.doc_id: (r.text, r.spans) for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == {1: ("Bank account <iban>, phone <tel>, mail <email> or <card>.", "x"), 2: (None, "y"), 3: ("", "z")}
    assert {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(docs).collect()} == {1: 4, 2: 0, 3: 0}


def test_bank_accounts_end_before_the_words_that_follow():
    # Published example accounts, none of a real person.
    accounts = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "DE89370400440532013000", "NO93 8601 1117 947"]
    for account in accounts:
        for after in ("", " BIC: X", " 2024 EUR", " PLEASE PAY", ", thanks"):
            assert personal_data.mask_text(f"Account {account}{after}") == f"Account <iban>{after}"
    assert personal_data.mask_text("IBAN " + " ".join(accounts)) == "IBAN " + " ".join(["<iban>"] * len(accounts))
    assert personal_data.mask_text(f"Account REF AB12 {accounts[0]} BIC") == "Account REF AB12 <iban> BIC"


# Common words of four languages, to make texts from.
WORDS = {
    "en": "the of and to in that was with for this have from they which their would there about when people".split(),
    "de": "der die und das nicht mit sich auf eine wird für ist auch werden nach durch über wenn zwischen".split(),
    "fr": "le les des est dans que une pour qui sur avec plus par sont mais nous être cette tout leur".split(),
    "ru": "что это как его она они был для все мы так уже если только когда время может быть после".split(),
}


def _text(lang, words):
    return " ".join(random.choice(WORDS[lang]) for _ in range(words))


def test_languages_of_unseen_and_mixed_texts(spark):
    random.seed(4)
    labelled = [(_text(lang, 80), lang) for lang in WORDS for _ in range(30)] + [(None, "en"), ("text", None)]
    model = language_id.train_language_model(spark.createDataFrame(labelled, "text string, lang string"))
    assert model.languages == ["de", "en", "fr", "ru"]
    unseen = [(i, _text(lang, 30), lang) for i, lang in enumerate([*WORDS] * 10)]
    odd = [(100, None, "und"), (101, "12 !?", "und"), (102, "漢字", "de"), (None, "the people", "en")]
    docs = spark.createDataFrame(unseen + odd, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in unseen + odd)
    assert all(0 <= r.score <= 1 for r in found.values())
    first, second = _text("en", 40), _text("fr", 60)
    spans = language_id.label_texts([f"{first} {second}"], model, 30.0)[0][2]
    assert [s["lang"] for s in spans] == ["en", "fr"] and abs(spans[1]["start"] - len(first) - 1) < 25
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == [*docs.columns, "lang"] and kept.count() == len(unseen) + 2


def test_viterbi_finds_the_best_sequence():
    from itertools import product

    random.seed(5)
    for _ in range(200):
        scores = np.array([[random.uniform(-5, 0) for _ in range(3)] for _ in range(6)])
        value = lambda path: scores[range(6), list(path)].sum() - 2.5 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(value, product(range(3), repeat=6)))
        assert value(language_id.label_words(scores, 2.5)) == pytest.approx(best)


def test_quality_of_held_out_texts(spark):
    random.seed(6)
    good = lambda: ". ".join(_text("en", 12).capitalize() for _ in range(15))
    bad = lambda: " | ".join("".join(random.choice("qxzjkvw") for _ in range(8)) for _ in range(60))
    rows = [(i, bad() if i % 4 == 0 else good()) for i in range(1200)]
    docs = spark.createDataFrame(rows + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(800)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train_quality_model(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 4 != 0) for i in range(800, 1200)]) > 0.97
    assert scores[5000] == scores[5001] and 0 <= scores[5000] <= 1
    neutral = quality.score_quality(docs, quality.train_quality_model(docs, labels.limit(0)))
    assert {r.score for r in neutral.collect()} == {0.5}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vocabulary = tokenizer_file(WORD_VOCABULARY)
    assert packing.pack_documents(none, vocabulary).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert byte_tokens.encode_documents(none, tokenizer_file(byte_tokens.BYTE_RANKS)).count() == 0
    model = language_id.train_language_model(none)
    assert language_id.keep_identified(none, model).count() == 0
    with pytest.raises(ValueError):
        language_id.keep_identified(docs, model)
