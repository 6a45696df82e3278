"""The text operators against brute-force versions, on the sample documents and on small odd rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mentiongraph.llm import bpe, near_duplicates, packing, personal_data, quality_rules, secret_scan, token_totals, toxicity
from mentiongraph.llm.weighted_minhash import signature
from mentiongraph.llm.words import mix

LONG = "word " * 30_000 + "x" * 5_000
ODD = [None, "", " \n\t", "One two", "One two", LONG, "É é ½ ² 一二 <|endoftext|> can't", "same line\nsame line\n\nsame line"]


@pytest.fixture(scope="module")
def documents(spark, sf01):
    return spark.read.parquet(f"{sf01}/documents.parquet")


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None, "en", 1, 5) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, start int, size int")


def sha(value: bytes) -> str:
    return hashlib.sha256(value).hexdigest()


def test_coding_equals_the_library(spark, sf01, texts):
    library = Tokenizer.from_file(bpe.vocabulary_path())
    rows = bpe.document_tokens(spark, sf01).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()))
        assert r.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False).encode())


def test_coding_of_odd_and_long_words():
    library, own = Tokenizer.from_file(bpe.vocabulary_path()), bpe.WordBpe(bpe.vocabulary_path())
    rng = random.Random(1)
    letters = "abcdeéßΣσİ ½²१9_'.\x1c\n\x00"
    cases = [t or "" for t in ODD] + ["".join(rng.choices(letters, k=60)) for _ in range(500)] + ["ab" * 3000]
    for case, ids in zip(cases, own.encode(cases), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(case, add_special_tokens=False).ids


def test_slots_hold_every_piece_once():
    rng = random.Random(2)
    for _ in range(40):
        counts = {length: rng.choice([1, 2, 3, 70]) for length in rng.sample(range(1, 65), 20)}
        sequences, ranks = defaultdict(list), defaultdict(int)
        for s in packing.plan_slots(counts, 64):
            assert s.first_rank == ranks[s.length]
            ranks[s.length] = s.end_rank
            for k in range(s.end_rank - s.first_rank):
                sequences[s.first_sequence + k // s.per_sequence].append((s.offset + k % s.per_sequence * s.length, s.length))
        assert ranks == counts
        for pieces in sequences.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= 64


def test_packing_is_gapless_and_tight(documents, odd):
    for rows, slack in ((packing.pack(documents).collect(), 1.02), (packing.pack(odd).collect(), 2.0)):
        filled = defaultdict(int)
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == filled[r.sequence_id]
            filled[r.sequence_id] += r.length
        assert max(filled.values()) <= packing.SEQUENCE_LENGTH
        assert len(filled) <= slack * sum(filled.values()) / packing.SEQUENCE_LENGTH + 1
    assert {r.doc_id for r in rows} == set(range(len(ODD)))
    assert packing.pack(odd.limit(0)).count() == 0


def test_totals_follow_changes_and_repeats(spark, scratch):
    columns = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    before = spark.createDataFrame([(1, "a", "en", "t", 5), (2, "a", "en", "t", 7), (3, None, "en", "t", 1)], columns)
    after = spark.createDataFrame([(1, "a", "en", "t", 6), (4, "b", "de", "t", 2), (3, None, "en", "t", 1)], columns)
    token_totals.commit(token_totals.changes_between(None, before), scratch, 1)
    for _ in range(2):  # the second time replaces the first
        token_totals.commit(token_totals.changes_between(before, after), scratch, 2)
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals.totals(spark, scratch).collect()}
    assert found == {("a", "en"): (1, 6), ("b", "de"): (1, 2), (None, "en"): (1, 1)}
    assert token_totals.totals(spark, f"{scratch}/none").count() == 0


PERSONAL = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([ -]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and sum((2 * int(x) - 9 * (x > "4")) if i % 2 else int(x) for i, x in enumerate(reversed(d))) % 10 == 0),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
)


def test_personal_data_equals_its_patterns():
    rng = random.Random(3)
    for _ in range(8000):
        text = "".join(rng.choices("0123456789012345@@..++-- ()ab_%/:é\n", k=rng.randint(0, 70)))
        expected = sorted(
            (m.start(), k, kind, m.end()) for k, (kind, regex, valid) in enumerate(PERSONAL)
            for m in re.finditer(regex, text) if valid(m[0], re.sub(r"\D", "", m[0]))
        )
        found = [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS]
        assert found == [(kind, start, end) for start, _, kind, end in expected], text


def test_personal_data_is_masked():
    # made-up contacts
    text = "Mail a.b@example.org, see ftp://me:pw@example.org/x, IBAN DE89 3704 0044 0532 0130 00."
    assert personal_data.mask_text(text) == "Mail <EMAIL>, see <LOGIN>/x, IBAN <IBAN>."


def test_secrets_equal_their_patterns(spark):
    # made-up credentials
    key = "".join(random.Random(4).choices("0123456789abcdef", k=40))
    cases = [
        None, "", f'token = "{key}"', "password=short", f"Secret:{key} api_key : abcdefgh", "AKIA" + "A1" * 8, f"{key} {key}",
        "é " + "".join(random.Random(5).choices("ABCDEFGHabcdefghijklmnop0123456789", k=30)),
        "123e4567-e89b-12d3-a456-426614174000 and /some/long/path/with/many/words/2024",
    ]
    rows = secret_scan.scan(spark.createDataFrame([*enumerate(cases)], "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(cases, rows, strict=True):
        expected = sorted(
            (m.start(), rank, p.kind, m.end()) for rank, p in enumerate(secret_scan.BASE_PATTERNS)
            for m in re.finditer(p.regex.replace(r"\x20", " "), text or "") if len(m[p.group]) >= p.least
        )
        assert [tuple(s) for s in row.base] == expected, text
    assert [[s.kind for s in r.added] for r in rows[-2:]] == [["text_entropy"], []]


def test_keys_in_either_case_are_found(spark):
    # made-up credentials
    keys = ["".join(random.Random(n).choices("0123456789ABCDEF", k=n)) for n in (32, 40, 64)]
    cases = [f"Key {k}." for k in keys] + [f"Key {keys[0].lower()[:31]}.", "123E4567-E89B-12D3-A456-426614174000", "1234567890" * 3]
    rows = secret_scan.scan(spark.createDataFrame([*enumerate(cases)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in r.added if "hex" in s.kind] for r in rows] == [[(4, 36)], [(4, 44)], [(4, 68)], [(4, 35)], [], []]


def test_window_entropy(spark):
    text = "aaaabcdeffff0123"
    expected = max(-sum(n / 8 * np.log2(n / 8) for n in Counter(text[i : i + 8]).values()) for i in range(9))
    row = spark.createDataFrame([(text,)], "t string").select(secret_scan.window_entropy(secret_scan.F.col("t"), 8)).first()
    assert row[0] == pytest.approx(expected)


def test_statistics_equal_a_plain_count(documents, odd, texts):
    for frame, own in ((documents, texts), (odd, dict(enumerate(ODD)))):
        for r in quality_rules.statistics(frame).drop("text").collect():
            text = own[r.doc_id] or ""
            words = re.findall(r"[^ \t-\r]+", text)
            lines = Counter(line for line in text.split("\n") if re.search(r"[^ \t-\r]", line))
            windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
            times = Counter(windows)
            covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
            expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(covered))
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_quality_rules_agree_with_labels(spark, sf01, documents):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    known = {r.doc_id: r.quality for r in labels.collect()}
    rules = quality_rules.learn_from_labels(documents, labels.where("doc_id % 2 = 0"))
    rows = [r for r in quality_rules.judge(documents, rules).select("doc_id", "kept", "base_failed").collect() if r.doc_id % 2 and not r.base_failed]
    right = [r.kept == (known[r.doc_id] == 1) for r in rows if r.doc_id in known]
    assert sum(right) >= 0.95 * len(right)
    assert quality_rules.learn_from_labels(documents, labels.limit(0)) == []
    assert quality_rules.keep_good(spark, documents, sf01).columns == documents.columns


def test_toxicity_on_documents_held_out(spark, sf01, odd):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, sf01).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.93 * len(rows)
    model = toxicity.fit([np.arange(3, dtype=np.uint32)] * 4, np.array([0, 1, 0, 1]), ["en"] * 4)
    scores = [r[0] for r in odd.select(toxicity.score(odd.text, model)).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(6)
    items = rng.integers(0, 2**63, 50).astype(np.uint64)
    a, b = rng.integers(1, 20, 50), rng.integers(1, 20, 50)
    agree = [(signature(mix(items + s), a, 64) == signature(mix(items + s), b, 64)).mean() for s in rng.integers(0, 2**62, 200).astype(np.uint64)]
    assert np.mean(agree) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.02)


def brute_groups(texts: dict[int, str | None]) -> dict[int, int]:
    bags = {i: Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) for i, t in texts.items() if (w := re.findall(r"\w+", (t or "").lower()))}
    group = {i: i for i in texts}
    for i in bags:
        for j in bags:
            if i < j and group[i] != group[j]:
                common = (bags[i] & bags[j]).total()
                if common >= 0.8 * (bags[i].total() + bags[j].total() - common):
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(spark, odd):
    rng = random.Random(7)
    first = [f"w{rng.randint(0, 500)}" for _ in range(200)]
    texts = dict(enumerate(ODD))
    for i in range(100, 190):  # made-up texts that drift apart by single words
        first = [w if rng.random() > 0.012 else "new" + w for w in first]
        texts[i] = " ".join(first)
    frame = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(frame).collect()}
    assert found == brute_groups(texts)
    assert near_duplicates.near_duplicates(frame.limit(0)).count() == 0
    assert near_duplicates.keep_one_of_each(odd).columns == odd.columns


def test_near_duplicates_without_ids_and_with_repeated_ids(spark):
    long = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcde"]
    rows = [
        (None, long[0]), (None, long[0] + " end"), (None, long[1]), (None, None),  # no ids
        (1, long[2]), (1, long[2]), (2, None), (2, None), (3, ""),  # loaded twice
        (4, long[3]), (4, long[4]), (5, long[3] + " end"), (6, long[4] + " end"),  # two texts under one id
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r.doc_id, (r.text or "")[:1]) for r in near_duplicates.keep_one_of_each(frame).collect())
    assert kept == Counter([(None, "a"), (None, "b"), (None, ""), (1, "c"), (2, ""), (3, ""), (4, "d"), (4, "e")])
    found = near_duplicates.near_duplicates(frame).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == kept.total()
    assert {r.doc_id: r.class_id for r in found} == {None: None, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 4}


def test_tokenizer_folder_is_a_setting():
    assert bpe.vocabulary_path() == os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
