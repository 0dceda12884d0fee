"""Operators that treat each text by itself: quality rules, secrets, tokens, toxicity."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from caseflow.llm import bpe, quality, secrets, toxicity
from tests.conftest import scale_dir, spark
from tests.llm.rows import documents, nothing, prose, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures_match_plain_counting(spark):
    def count(text):
        w = WORD.findall(text or "")
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    found = quality.score_quality(documents(spark, "n_words kept")).orderBy("doc_id").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(r[n] for n in names) for r in found] == [count(t) for t in texts()]
    assert [r.kept for r in found if r.text is None or r.n_words < 50 or r.text.startswith("same")] == [False] * 7
    assert quality.score_quality(nothing(spark)).count() == 0


def test_line_rules_remove_lines_and_reject_what_loses_too_much(spark):
    good, more = prose(60).capitalize() + ".", prose(60, 2).capitalize() + "."
    menu = " | ".join(prose(40, 1).split())
    rows = [(1, f"{good}\nAll rights reserved.\n{more}"), (2, f"{menu}\n{good}"), (3, good.upper()), (4, f"Home\n{good}\n\n{more}")]
    found = {r.doc_id: r for r in quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.kept for i, r in found.items()} == {1: True, 2: False, 3: False, 4: True}
    assert found[1].clean_text == f"{good}\n{more}" and found[4].clean_text == f"{good}\n\n{more}"


def test_prose_may_mention_notices(spark):
    notices = ["All rights reserved.", "This website uses cookies to ensure you get the best experience on our website.",
               "By using this site you agree to our terms of service and privacy policy.", "Please enable JavaScript to view this page."]
    mentions = ["cookie", "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "we use cookies",
                "accept all cookies", "enable JavaScript", "enable cookies", "lorem ipsum"]
    lines = [f"{prose(40, i).capitalize()} {m} {prose(40, i + 50)}." for i, m in enumerate(mentions)]
    rows = list(enumerate([*lines, f"{prose(80).capitalize()} {' and '.join(mentions)} {prose(150, 2)}.", "\n".join([*lines, *notices])]))
    found = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.clean_text for r in found] == [*(text for _, text in rows[:-1]), "\n".join(lines)]
    assert all(r.kept for r in found)


def forge_token(body: str, good: bool = True) -> str:
    value, digits = zlib.crc32(body.encode()) + (not good), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = secrets.DIGITS[digit] + digits
    return f"ghp_{body}{digits}"


def test_secrets_are_found_where_plain_patterns_find_them():
    # All credentials here are made up.
    pieces = ["password=", "Token: ", "api_key", "APIKEY='", "secret", "abc", "abcdef1", ":", " ", "=", '"', "AKIA", "ABCDEFGH12345678",
              "0123456789abcdef01234567", "İ", "ſecret=abcdefg", "\n", "token=token:abcdef"]
    rng, find = random.Random(3), secrets.SecretFinder()
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 9)))
        expected = [("assign", *m.span()) for m in re.finditer(secrets._ASSIGN, text) if len(m[1]) >= 6]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert find(text) == sorted(expected, key=lambda x: (x[1], secrets.KINDS.index(x[0]))), text


def test_checksums_decide_and_masks_cover_overlaps(spark):
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # made up
    good, bad = forge_token(body), forge_token(body, False)
    find = secrets.SecretFinder()
    assert find(f"x {good} y") == [("forge", 2, 42)] and find(f"x {bad} y") == []
    rows = [(1, f"{good} token={'0f' * 15}."), (2, None), (3, ""), (4, "plain")]
    masked = secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS secrets")).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["<secret> <secret>", None, "", "plain"]
    assert [r.secrets for r in masked] == [1] * 4


def test_masks_spare_code_prose_and_digests(spark):
    commit = "3f786850e387550fdab836ed7e6dc881de23001b"
    # Made-up credentials in their usual forms.
    hidden = ["password=b7db7aa4a5", "token: " + commit, "0123456789abcdef0123456789abcdef", "github_pat_" + "a1" * 11 + "_" + "B2" * 29 + "c",
              "xoxb-123456789012-abcdefABCDEF", "AIza" + "Sy-_9" * 7]
    spared = ["token = tokenizer.decode(ids)", "see " + commit, "The secret: persistence.", "xoxb-short", "AIzaShort"]
    texts = [f"a {x} b" for x in [*hidden, *spared]]
    masked = secrets.mask_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["a <secret> b"] * len(hidden) + texts[len(hidden) :]


def test_lines_in_scripts_without_capitals_are_no_shouting(spark):
    lines = {"他在NBA打球。": False, "يلعب في NBA الآن.": False, "BUY NOW!": True, "BUY NOW, 100 % OFF!": True, "Buy now, it is good.": False}
    found = spark.createDataFrame([(x,) for x in lines], "x string")
    assert {r.x: r.fails for r in found.select("x", quality.line_fails(found.x).alias("fails")).collect()} == lines


def test_whole_private_keys_are_found():
    # Made-up keys: random characters between the usual lines.
    rng, find = random.Random(11), secrets.SecretFinder()
    lines = ["".join(rng.choices(secrets.DIGITS + "+/", k=n)) for n in (64, 64, 64, 22)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    plain, encrypted = [begin, *lines, end], [begin, *headers, *lines, end]
    blocks = [mark.join(block) for block in (plain, encrypted, plain[:-1], encrypted[:-1]) for mark in ("\n", "\r\n", r"\n", r"\r\n", r"\\n")]
    blocks += ['\\n" +\n    "'.join(plain), "\\n'\n'".join(plain), "\n".join(plain).replace("/", r"\/"), " ".join(encrypted), begin]
    for block in blocks:
        for before, after in [("", ""), ('{"key": "', '", "name": "first"}'), ("A key:\n", "\nThat was the key.")]:
            keys = [x for x in find(before + block + after) if x[0] == "private_key"]
            assert keys == [("private_key", len(before), len(before + block))], before + block + after
    assert find(f"{begin} opens a key, and text follows.") == [("private_key", 0, len(begin))]
    assert find(f"{begin}\nNote: text follows.") == [("private_key", 0, len(begin))]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_tokens_equal_those_of_merging(spark, tokenizer):
    plain, tables = Tokenizer.from_file(tokenizer), bpe.BpeTables(bpe.tokenizer_definition(tokenizer))
    rng = random.Random(5)
    pieces = ["a", "the", "ing", " ", "  ", "\n", "\x85", " ", "é", "中", "😀", "<|endoftext|>", "<|", "'s", "1", "½", "\x00", "aaaaaaaaa", "--"]
    for text in ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3000)]:
        ids = np.frombuffer(tables.encode(text), np.int32)
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text
        assert tables.decode(ids, np.array([len(ids)])) == [text]
    definition = bpe.tokenizer_definition(tokenizer)
    found = bpe.decode_ids(bpe.encode_texts(documents(spark, "token_ids decoded"), definition), definition).orderBy("doc_id").collect()
    assert [r.token_ids for r in found] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts()]
    assert [r.decoded for r in found] == [t or "" for t in texts()]
    assert found == bpe.encode_texts(documents(spark, "decoded"), definition, decoded="decoded").orderBy("doc_id").collect()
    assert bpe.decode_ids(bpe.encode_texts(nothing(spark), definition), definition).count() == 0


def test_remembered_words_stay_within_their_bytes(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 40_000)
    plain, tables, rng = Tokenizer.from_file(tokenizer), bpe.BpeTables(bpe.tokenizer_definition(tokenizer)), random.Random(7)
    for size in [3, 9, 4000] * 60:
        text = " ".join("".join(rng.choices("aeinrst", k=size)) for _ in range(5))
        assert np.frombuffer(tables.encode(text), np.int32).tolist() == plain.encode(text, add_special_tokens=False).ids
        assert tables.known_bytes == sum(bpe.ENTRY_BYTES + 4 * len(w) + len(ids) for w, ids in tables.known.items()) <= 40_000
        assert len(tables.apart) <= 40_000 / bpe.ENTRY_BYTES + 1


def test_unfinished_characters_decode_like_the_plain_decoder(tokenizer):
    plain, tables, rng = Tokenizer.from_file(tokenizer), bpe.BpeTables(bpe.tokenizer_definition(tokenizer)), random.Random(6)
    for _ in range(500):
        ids = [rng.randrange(50257) for _ in range(6)]
        assert tables.decode(np.array(ids), np.array([6])) == [plain.decode(ids, skip_special_tokens=False)]


def test_toxicity_is_learned_and_holds_on_unseen_labels(spark):
    rows = [(i, prose(40, i) + (" grumblewort" if i % 3 == 0 else "") + " " + prose(20, -i), int(i % 3 == 0)) for i in range(300)]  # the insult is made up
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:200], "doc_id long, text string, toxic int"))
    found = toxicity.score_toxicity(spark.createDataFrame(rows[200:], "doc_id long, text string, score int"), model).collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 == 0) for r in found]) > 0.95
    odd = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark), model).collect()}
    assert odd[4] == odd[5] and all(0 <= s <= 1 for s in odd.values())


@pytest.mark.parametrize("toxic, expected", [([], 0.5), ([0, 0, 0], 1 / 8), ([None], 0.5)])
def test_toxicity_without_both_labels_is_their_share(spark, toxic, expected):
    labelled = spark.createDataFrame([("text", t) for t in toxic], "text string, toxic int")
    scores = toxicity.score_toxicity(documents(spark), toxicity.fit_toxicity(labelled)).select("score").distinct().collect()
    assert [r.score for r in scores] == [pytest.approx(expected)]


def test_toxicity_of_held_out_documents(spark):
    path = scale_dir("sf0.1")
    found = toxicity.toxic_documents(spark, path).where("held_out").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) > 0.8 and counts[1, 1] / (counts[1, 1] + counts[0, 1]) > 0.8
