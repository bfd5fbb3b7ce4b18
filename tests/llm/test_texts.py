"""Text operators against plain versions on small made-up texts, with nulls, repeats and clashing columns."""

import collections
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from agrilens.llm import near_texts, packing, personal, pieces, quality, repeats, sharding
from agrilens.llm.jobs import tokenizer_file
from agrilens.llm.shingles import word_bounds
from agrilens.session import read_table

SCHEMA = "doc_id long, text string, row long, size int, score string"  # names that results or helpers use


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    shared = words(rng, 150)
    long = words(rng, 400)
    copies = long.split()
    copies[200] = "changed"
    return [None, "", " ", "Café – naïve 東京 ▁ \x1c end", "short", "short", long, long, " ".join(copies),
            words(rng, 60) + " " + shared, shared + " " + words(rng, 80), "ab " * 400, words(rng, 9000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 7, None, "x") for i, t in enumerate(texts)], SCHEMA)


def test_a_finished_task_returns_the_memory_of_its_batches():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * 4096

    with packing.words_in_use(tokenizer_file(packing.TOKENIZER_FILE)):
        before = resident()
        batches = [pa.array(range(20_000)) for _ in range(1500)]  # 240 MB
        assert resident() - before > 200e6
        del batches
    assert resident() - before < 100e6


def test_packing_places_every_token_once(documents, texts):
    path = tokenizer_file(packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path, max_tokens=512, keep_ids=True).collect()
    made = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(made[r.doc_id]) and r.length == len(r.ids) <= 512
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        made[r.doc_id] += r.ids
    assert dict(made) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= -(-sum(map(len, made.values())) // 512) + 1
    assert packing.pack_documents(documents.limit(0), path).count() == 0


def test_shards_fit_and_hold_every_row(documents, texts):
    rows = sharding.shard_documents(documents, 4000).collect()
    total = collections.Counter()
    count = collections.Counter()
    for r in rows:
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())
        total[r.shard] += r.n_bytes
        count[r.shard] += 1
    assert len(rows) == len(texts) and all(total[r.shard] == r.shard_bytes for r in rows)
    assert all(n <= 4000 or count[s] == 1 for s, n in total.items())
    assert not any(a != b and b.startswith(a) for a in total for b in total)


def test_one_key_with_many_rows_is_split(spark):
    rows = sharding.shard_documents(spark.range(500).selectExpr("null as doc_id", "repeat('x', 100) as text"), 2000)
    assert rows.count() == 500 and rows.agg({"shard_bytes": "max"}).first()[0] <= 2000


def test_links_equal_those_of_all_pairs(documents, texts, spark):
    def shingles(text):
        w = "".join(c if c.isalnum() or c == "_" or ord(c) > 127 else " " for c in (text or "").lower()).split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    links = {i: {j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)}
             for i, a in enumerate(sets)}
    rows = {r.doc_id: r for r in near_texts.near_texts(documents).collect()}
    assert {i: r.n_links for i, r in rows.items()} == {i: len(x) for i, x in links.items()}
    assert [rows[i].class_id for i in (6, 7, 8)] == [6, 6, 6] and rows[0].class_id == 0 and rows[1].class_id == 1
    assert near_texts.near_texts(documents.limit(0)).count() == 0


@pytest.mark.parametrize("group_segments", [4096, 1])
def test_repeats_equal_those_of_counted_windows(documents, texts, group_segments):
    data = [(t or "").encode() for t in texts]
    count = collections.Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    for r in repeats.remove_repeats(documents, 400, group_segments).collect():
        d = data[r.doc_id]
        gone = {j for i in range(len(d) - 399) if count[d[i:i + 400]] > 1 for j in range(i, i + 400)}
        assert bytes(r.kept) == bytes(c for i, c in enumerate(d) if i not in gone)
        assert (r.n_bytes, r.n_removed) == (len(d), len(gone)) and (r.row, r.score) == (7, "x")
        assert r.n_spans == sum(i - 1 not in gone for i in gone)
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_pieces_decode_to_the_text(documents):
    rows = pieces.encode_pieces(documents, tokenizer_file(pieces.MODEL_FILE)).collect()
    assert all(r.exact and r.n_ids == len(r.ids) for r in rows) and len(rows) == documents.count()


def test_best_pieces_have_the_highest_score():
    vocabulary = pieces.pieces(tokenizer_file(pieces.MODEL_FILE))
    scores = {p: v[2] for p, v in vocabulary.automaton.items()}
    rng = random.Random(4)
    parts = ["th", "er", "ion", "▁", "na", "q", "é", "zz", "1", "ing", "the", "s"]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(300)]
    for word in ["▁the", "▁there", "▁nation", "xyzzy", *made]:
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[s] + scores.get(word[s:end], -1e9) for s in range(end)))
        total = 0.0
        for i in vocabulary.best(word):
            total += scores[vocabulary.spelled[i].decode().replace(" ", "▁")]
        assert total == best[-1], word


def test_texts_take_no_more_pieces_than_by_merging(spark, sf001):
    import sentencepiece

    path = tokenizer_file(pieces.MODEL_FILE)
    texts = read_table(spark, sf001, "documents").select("doc_id", "text").where("text is not null")
    merged = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = sum(len(merged.encode(r.text)) for r in texts.toLocalIterator())
    assert pieces.encode_pieces(texts, path).agg({"n_ids": "sum"}).first()[0] <= expected


def test_ranking_learns_from_preferences(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, 80) if i % 4 else words(rng, 80).upper().replace(" ", "!! "), 1 if i % 4 else 0)
            for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranker = quality.fit_ranker(frame, frame.where("doc_id < 200").select("doc_id", "quality"))
    scored = quality.score_quality(frame.where("doc_id >= 200"), ranker).collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 196
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "y")], "doc_id long, text string, score string")
    assert len({r.score for r in quality.score_quality(odd, ranker).collect()}) == 1


def test_ranking_learns_from_every_labelled_document(spark):
    """More documents of one label than of the other, and pairs that cover both."""
    rng = random.Random(2)
    texts = [words(rng, rng.randint(1, 6)) + "!" * (i % 7) for i in range(12_000)]
    frame = spark.createDataFrame([(i, t, int(i % 12 > 0)) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    ranker = quality.fit_ranker(frame, frame)
    assert ranker.mean == pytest.approx(quality.features(texts).mean(axis=0))
    assert sum(r.score < 0.5 for r in quality.score_quality(frame, ranker).collect()) == pytest.approx(1000, abs=20)
    rows = spark.createDataFrame([(i < 3, [float(i)]) for i in range(10)], "good boolean, x array<double>")
    for least, each in ((1, 1), (10**6, 3)):
        pairs = {(r.ahead[0], r.behind[0]) for r in quality.preferences(rows, 3, 7, least).collect()}
        assert len(pairs) == 7 * each and {a for a, _ in pairs} == {0, 1, 2} and {b for _, b in pairs} == {*range(3, 10)}
    for label, score in ((1, 0.73), (0, 0.5)):
        one = quality.fit_ranker(frame, frame.where(f"quality = {label}").limit(5))
        assert one.score(["a b", ""]) == pytest.approx([score] * 2, abs=0.01)


def test_personal_data(spark):
    # Made-up contact data; the card numbers are test numbers that pass the check digit.
    card = "4111111111111111"
    text = f"é mail a.b@mail.example.com, ip 10.0.0.255 or 10.0.0.256, card {card}, call +1 (555) 555-0100."
    found = {k: [text[a:b] for kind, a, b in personal.plain_spans(text) if kind == k] for k in personal.KINDS}
    assert found == {"email": ["a.b@mail.example.com"], "ip": ["10.0.0.255"], "card": [card], "phone": ["+1 (555) 555-0100"]}
    rows = spark.createDataFrame([(1, text, 1), (2, None, 2), (3, "", 3)], "doc_id long, text string, spans int")
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(personal.find_personal_data(rows, None)).collect()}
    assert masked[1] == "é mail [email], ip [ip] or 10.0.0.256, card [card], call [phone]." and not masked[2]


def test_tagger_finds_numbers_side_by_side(spark):
    # Made-up numbers: the pattern reads two neighbours as one number and drops it.
    rng = random.Random(2)
    rows = []
    for i in range(300):
        number = [rng.randrange(10) for _ in range(15)]
        number = next(n for n in ([*number, d] for d in range(10)) if personal.passes_luhn(n))
        rows.append((i, f"{words(rng, 8)} {''.join(map(str, number))} {words(rng, 8)}"))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = personal.fit_tagger(frame)
    numbers = [t.split()[8] for _, t in rows]
    pairs = [f"see {a} {b} now" for a, b in zip(numbers[::2], numbers[1::2])]
    assert not any(map(personal.plain_spans, pairs))
    assert sum(len(s) == 2 for s in personal.tagged_spans(tagger, pairs)) >= 0.8 * len(pairs)


def test_suffixes_sorted_in_parts_are_in_order():
    from agrilens.llm.suffixes import sorted_directly

    data = b"abab\0bababa\0aab\0"
    text = np.frombuffer(data, np.uint8).astype(np.uint16) + 1
    text[[4, 11, 15]] = 0
    seeds = np.array([i for i in range(len(data)) if data[i]])
    stop = np.array([data.index(b"\0", i) for i in seeds.tolist()])
    for rows in (1, 3, 100):
        order = sorted_directly(data, text, seeds, stop, rows)
        found = [data[i:data.index(b"\0", i)] for i in order.tolist()]
        assert found == sorted(found) and sorted(order.tolist()) == seeds.tolist()


def test_passages_are_cut_by_their_words(spark):
    rng = random.Random(6)
    long, short, other = (words(rng, n) for n in (51, 50, 30))
    own = [words(rng, 40) for _ in range(6)]
    rows = [f"{own[0]} {long} {own[1]}", f"{own[2]}, {long}. {own[3]}", f"{own[4]}; {short}! {other}", f"{short}? {own[5]}", other]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_passages(frame).collect()}
    assert len(long) < 400 and kept == {i: t.replace(long, "") for i, t in enumerate(rows)}
    assert repeats.remove_passages(frame.limit(0)).count() == 0


def test_repeated_runs_of_words_equal_a_plain_count(spark):
    rng = random.Random(11)
    shared = [" ".join(rng.choice("ab東é") * rng.randint(1, 3) for _ in range(rng.randint(5, 40))) for _ in range(12)]
    made = ["".join(rng.choice([*shared, "x", words(rng, 9)]) + rng.choice(" ,. \n") for _ in range(rng.randint(1, 7))) for _ in range(60)]
    runs = collections.defaultdict(list)
    for i, text in enumerate(made):
        data = text.encode()
        start, end = word_bounds(np.frombuffer(data + b" ", np.uint8))
        for a, b in zip(start.tolist(), end[7:].tolist()):
            runs[data[a:b]].append((i, a, b))
    want = [bytearray(len(t.encode())) for t in made]
    for places in runs.values():
        for i, a, b in places if len(places) > 1 else []:
            want[i][a:b] = b"\1" * (b - a)
    frame = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept) for r in repeats.remove_passages(frame, words=8).collect()}
    assert kept == {i: bytes(c for c, gone in zip(t.encode(), want[i]) if not gone) for i, t in enumerate(made)}


def test_pipeline_runs_whole(spark, sf0001):
    """All stages over stored tables; the pieces hold the masked texts' tokens, gapless."""
    docs = read_table(spark, sf0001, "documents")
    packed = corpus_pipeline.run(spark, sf0001).collect()
    assert 0 < len({r.doc_id for r in packed}) <= docs.count()
    assert {r.doc_id for r in packed} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(len(r.ids) == r.length <= 4096 for r in packed)
    by_document = collections.defaultdict(list)
    for r in packed:
        by_document[r.doc_id].append((r.start, r.length))
    for pieces_ in by_document.values():
        starts, lengths = zip(*sorted(pieces_))
        assert list(starts) == [sum(lengths[:i]) for i in range(len(starts))]


def test_pipeline_cuts_short_passages(spark):
    rng = random.Random(7)
    passage = words(rng, 60)
    rows = [(i, f"{words(rng, 50)}. {passage}. {words(rng, 50)}", 0) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = corpus_pipeline.cut_repeats(spark, docs, "").collect()
    assert len(passage) < 400 and {r.text for r in found} == {t.replace(passage, "") for _, t, _ in rows}
    assert all(r.n_chars == len(r.text) for r in found)


def test_pipeline_keeps_one_of_repeated_rows_and_of_rows_without_id(spark):
    rng = random.Random(8)
    a, b, c, d = (words(rng, 120) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, c), (3, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == sorted([(1, a), (None, b), (None, c), (3, d)], key=lambda r: r[1])


def test_overlapping_personal_data_is_masked_whole(spark):
    # Made-up contact data.
    cases = {"at 1.2.3.4.john@x.com now": "at [email] now", "+14155550123@sms.example.com": "[email]",
             "a@x.com b@x.com": "[email] [email]", "none": "none", None: None}
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(personal.find_personal_data(rows, None)).collect()}
    assert masked == dict(enumerate(cases.values()))


def test_words_of_all_scripts():
    text = "Été l’eau «x_1» 東京、ab京 ไทย　हिन्दी😀 ｅｎｄ。"
    data = text.encode()
    found = [data[a:b].decode() for a, b in zip(*word_bounds(np.frombuffer(data, np.uint8)))]
    assert found == ["Été", "l", "eau", "x_1", "東", "京", "ab", "京", "ไ", "ท", "ย", "हिन्दी😀", "ｅｎｄ"]


def test_near_copies_without_spaces_are_linked(spark):
    rng = random.Random(9)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200))
    rows = [(1, text), (2, text[:100] + "あ" + text[101:]), (3, text[::-1])]
    found = near_texts.near_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {1: 1, 2: 1, 3: 3}


def test_ids_of_texts_in_many_scripts():
    rng = random.Random(8)
    blocks = [(0x20, 0x180), (0x370, 0x530), (0x900, 0xA00), (0x1E00, 0x2070), (0x3040, 0x3100), (0xAC00, 0xAC40)]
    letters = [chr(c) for low, high in blocks for c in range(low, high)]
    path = tokenizer_file(packing.TOKENIZER_FILE)
    words, plain = packing.WordIds(path), Tokenizer.from_file(path)
    made = ["CUMHURİYETİ, ΑΣ. क़, ড়!", *("".join(rng.choice(letters if rng.random() < 0.6 else " .,!?aİ\n") for _ in range(40)) for _ in range(5000))]
    for text in made:
        assert words.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_spans_equal_the_plain_patterns():
    """Random texts of the characters that matter, and long runs, which take no longer than their length asks for."""
    rng = random.Random(9)
    patterns = {**personal.PATTERNS, "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")}
    for _ in range(20_000):
        text = "".join(rng.choice("0123456789111.. -+()@@ab_%é\n") for _ in range(rng.randint(0, 60)))
        want = [(kind, *m.span()) for kind in personal.KINDS for m in patterns[kind].finditer(text) if personal.valid(kind, m[0])]
        assert personal.plain_spans(text) == sorted(want, key=lambda s: (s[1], personal.KINDS.index(s[0]))), text
    started = time.monotonic()
    for text in ("7" * 10**6, "a" * 10**6 + "@b", "a@" * 10**5, "1." * 10**5):
        personal.plain_spans(text)
        personal.places(text)
    assert time.monotonic() - started < 10


def test_numbers_beside_long_digit_runs_are_read():
    """A phone number made up for the test, in one run with 70 digits."""
    text = "7" * 70 + " +49 30 5550 1234"
    assert personal.places(text) == [(0, len(text))]


def test_labels_are_joined_to_features_not_to_texts(spark):
    docs = spark.createDataFrame([(1, "One text."), (2, "Another one."), (None, "No id.")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None)], "doc_id long, quality int")
    rows = quality.measured(docs, labels)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInArrow")
    assert sorted(r.good for r in rows.collect()) == [False, True]
