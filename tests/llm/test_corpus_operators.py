"""The training-data operators against brute force, exact round trips and odd rows."""

import math
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.llm import (
    byte_tokens, common, language_model, line_rules, neighbours, packing, page_text, sharding, simhash, token_counts,
    weak_quality,
)
from curata.llm.word_tokens import WordTokens

# Invented texts; ids, texts and extra columns hold what real tables sometimes do.
CLEAN = "The river rose over night and the people of the town carried sand to the banks. "
ODD_DOCS = [
    (1, CLEAN * 1 + " ".join(f"Word{i} follows word{i + 1} here." for i in range(30)), "a", 5),
    (1, CLEAN * 1 + " ".join(f"Word{i} follows word{i + 1} here." for i in range(30)), "a", 5),
    (2, None, None, None), (3, "", "b", 0), (None, "One short line without an id.", "b", None),
    (4, " \t\n\v\f\r ", "b", 1), (5, "x" * 70_000, "c", 9), (6, "long text. " * 9_000, "c", 9),
    (7, "Ünïcödé 日本語 😀 don't a b \0 | # <|endoftext|>", "d", 2),
]
SCHEMA = "doc_id bigint, text string, fingerprint string, shard int"  # the last two clash with results


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD_DOCS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_line_rules_count_and_clean():
    text = "a b c a b c\na b c a b c\n\nHome | News | Sport | Shop\n" + CLEAN.strip()
    words, chars, symbols, repeated_lines, repeated_words, failed, kept, cleaned = line_rules.judge(text)
    assert (words, symbols, repeated_lines) == (12 + 7 + 16, 3, 1)
    assert chars == sum(len(w) for w in text.split())
    assert repeated_words == 12 and failed and not kept
    assert cleaned == "\n" + CLEAN.strip()


def test_sentences_may_run_over_lines():
    story = " ".join(f"On day{i} people{i} of town{i} carried sand{i} to the{i} banks of{i} river{i} Elbe." for i in range(9))
    wrapped = textwrap.fill(story, 45)
    assert line_rules.judge(wrapped)[-2:] == (True, wrapped)
    menu = "Home News Sport Shop\nAll Towns And Rivers\n"
    assert line_rules.judge(menu + wrapped)[-2:] == (True, wrapped)


MENU = "\n".join(f"{a} {b}" for a in ("Home", "News", "Sport", "Shop", "Help", "Jobs", "Maps") for b in ("today", "abroad", "guide", "A-Z"))
PROSE = "\n".join(f"On day{i} the people{i} of town{i} carried sand{i} to the banks{i}." for i in range(12))


def test_menus_go_and_lists_stay():
    assert line_rules.judge(MENU)[-2:] == (False, "")
    assert line_rules.judge(f"{MENU}\n\n{PROSE}\n{MENU.lower()}")[-1].strip() == PROSE
    poem = "\n".join(f"and the {w} went over the hill{i}" + ",." [i % 2] for i, w in enumerate(["wind", "rain"] * 8))
    for text in (f"{PROSE}\nWhat to bring:\n{MENU}", f"{PROSE}\n{MENU}\n{PROSE.upper()}", f"A Heading\n{PROSE}\nThe End", f"{PROSE}\n{poem}"):
        assert line_rules.judge(text)[-2:] == (True, text)


def test_counts_of_lines_and_words_equal_plain_ones(empty):
    rng = random.Random(13)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "c", " ", " ", "\n", "\t", "|", "#", "\u00a0", "é"]) for _ in range(rng.randint(0, 90)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert line_rules.judge(text)[:6] == (*want, len(words) < 50 or 2 * len(again) > len(words))
    assert line_rules.with_line_verdicts(empty).count() == line_rules.clean_documents(empty).count() == 0


@pytest.mark.parametrize("sentence", ["नदी{0} रात{0} में बढ़{0} गई।", "دریا{0} رات{0} کو چڑھ{0} گیا۔", "ወንዙ{0} በሌሊት{0} ሞላ።", "แม่น้ำ{0} ขึ้น{0} ใน คืน{0}"])
def test_sentences_of_other_scripts_end(sentence):
    text = "\n".join(sentence.format(i) for i in range(20))
    assert line_rules.judge(text)[-2:] == (True, text)


def test_clean_documents_keep_their_columns(odd):
    rows = line_rules.clean_documents(odd).collect()
    assert [r["doc_id"] for r in rows] == [1, 1]
    assert rows[0].__fields__ == odd.columns


def linked_groups(ids, prints, bits):
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= bits
    names = np.array(ids)
    while True:
        new = np.array([names[row].min() for row in near])
        if (new == names).all():
            return new
        names = new


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 20)  # so that hot buckets are dealt over cells
    rng = np.random.default_rng(1)
    prints = list(rng.integers(0, 2**64, size=40, dtype=np.uint64))
    for _ in range(260):
        flips = sum(1 << int(b) for b in rng.choice(64, size=rng.integers(1, 7), replace=False))
        prints.append(prints[rng.integers(len(prints) if rng.random() < 0.5 else 5)] ^ np.uint64(flips))
    prints = np.unique(np.array(prints))
    signed = prints.view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    roots = {r["node"]: r["root"] for r in simhash.stars(simhash.near_links(table)).collect()}
    expected = linked_groups(signed, prints, simhash.MAX_BITS)
    assert [roots.get(p, p) for p in signed] == expected.tolist()


def test_fingerprints_equal_plain_ones():
    import xxhash

    rng = random.Random(14)
    for _ in range(200):
        text = " ".join(rng.choice(["Ab", "b", "É", "c\u00a0d", "\t"]) for _ in range(rng.randint(1, 700)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a"))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles] if words else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == bits


def test_fingerprint_of_few_words():
    import xxhash

    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One  TWO") % 2**64 == xxhash.xxh64_intdigest("one two", 42)


def test_groups_without_ids_and_reused_ids_keep_their_texts(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("ash", "birch", "cedar", "elm")]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (None, texts[2])]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == list(zip(texts, (None, None, 1, 1)))


def test_one_document_of_each_group_stays(odd, empty):
    kept = simhash.one_per_group(odd)
    assert sorted(kept.toPandas()["doc_id"].dropna()) == [1, 2, 5, 6, 7]
    assert kept.columns == odd.columns
    assert simhash.near_duplicate_groups(empty).count() == simhash.one_per_group(empty).count() == 0


@pytest.mark.parametrize("seed", range(25))
def test_layouts_hold_every_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 2048])
    counts = Counter(rng.randint(1, capacity) for _ in range(rng.choice([1, 4, 40, 900])))
    used, sequences = Counter(), 0
    for pieces, times in packing.layouts_for(dict(counts), capacity):
        assert sum(length * n for length, n in pieces.items()) <= capacity
        used.update({length: n * times for length, n in pieces.items()})
        sequences += times
    assert used == counts
    assert sequences <= 1.3 * math.ceil(sum(k * n for k, n in counts.items()) / capacity) + 1


def fewest_sequences(lengths, capacity):
    """The best possible packing, by trying every place for every piece."""
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[at]}:
            left = list(rooms)
            left.remove(room)
            place(at + 1, left + [room - lengths[at]])
        place(at + 1, rooms + [capacity - lengths[at]])

    place(0, [])
    return best


def test_reduction_needs_no_more_sequences_than_best_fit_or_than_can_be():
    rng, optimal = random.Random(11), 0
    cases = [(100, [15, 35, 40])]
    cases += [(c := rng.choice([10, 30, 100]), sorted((rng.randint(1, c) for _ in range(rng.randint(1, 9))), reverse=True)) for _ in range(1500)]
    for capacity, lengths in cases:
        used = sum(times for _, times in packing.layouts_for(dict(Counter(lengths)), capacity))
        plain = sum(times for _, times in packing._best_fit(dict(Counter(lengths)), capacity))
        fewest = fewest_sequences(lengths, capacity)
        assert fewest <= used <= plain
        optimal += used == fewest
        if lengths == [15, 35, 40]:
            assert used == 1
        settled = packing._reduce(rest := dict(Counter(lengths)), capacity)  # what it fixes belongs to some best packing
        assert sum(t for _, t in settled) + fewest_sequences(sorted(Counter(rest).elements(), reverse=True), capacity) == fewest
    assert optimal >= 0.98 * len(cases)


def test_packed_pieces_fill_sequences_without_overlap(odd, empty):
    packed = packing.pack_documents(odd).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= packing.CAPACITY
    rows = packed.sort_values(["sequence_id", "offset"])
    assert (rows["offset"] == rows.groupby("sequence_id")["length"].cumsum() - rows["length"]).all()
    assert len(packed[packed["doc_id"] == 2]) == 1 and packed[packed["doc_id"] == 2]["length"].item() == 1
    assert packing.pack_documents(empty).count() == 0


def test_word_tokens_equal_the_tokenizer():
    encoder = WordTokens(tokenizer("word_bpe_49k.json"))
    rng = random.Random(5)
    texts = [d[1] for d in ODD_DOCS if d[1]] + ["ŒUVRE İb ΣΑΣ 'sab x'S ½ ² é a\x85b _a_b 12ab!!?"]
    texts += ["".join(rng.choice("abcXYZé 'st.,;9_日́") for _ in range(80)) for _ in range(300)]
    for text, packed in zip(texts, encoder.encode_all(texts)):
        expected = encoder.full.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == expected


def test_byte_tokens_equal_one_pass_and_round_trip(monkeypatch):
    monkeypatch.setattr(byte_tokens, "LEAF_CHARS", 7)
    monkeypatch.setattr(byte_tokens, "WINDOW_CHARS", 2)
    encoder = byte_tokens.encoding(byte_tokens.default_ranks())
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choice("ab Z19'sdtrevl\n\t .,é日́😀_") for _ in range(rng.randint(0, 60)))
        ids = byte_tokens.encode(encoder, text)
        assert ids == encoder.encode_ordinary(text)
        assert byte_tokens.decode(encoder, ids) == text.encode()


def test_byte_tokens_of_odd_rows(odd, empty):
    rows = byte_tokens.with_decoded(byte_tokens.with_tokens(odd)).collect()
    assert [bytes(r["decoded"]).decode() for r in rows] == [d[1] or "" for d in ODD_DOCS]
    assert byte_tokens.with_digests(empty).count() == 0


def test_counts_follow_edits(monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT_CHARS", 5)
    encoder = byte_tokens.encoding(byte_tokens.default_ranks())
    rng = random.Random(9)
    for _ in range(1500):
        text = "".join(rng.choice("ab Z19's\n .é") for _ in range(rng.randint(0, 60)))
        tree = token_counts.CountTree.of(encoder, text)
        for _ in range(4):
            start = rng.randint(0, len(text) + 2)
            end, new = start + rng.randint(0, 20), "".join(rng.choice("a '9") for _ in range(rng.randint(0, 9)))
            expected = text[:start] + new + text[end:]
            text, _ = tree.edit(encoder, text, start, end, new)
            assert (text, tree.tokens) == (expected, len(encoder.encode_ordinary(expected)))


def test_later_calls_continue_where_earlier_ones_stopped(spark):
    encoder = byte_tokens.encoding(byte_tokens.default_ranks())
    rng = random.Random(12)
    counted = token_counts.with_count_trees(spark.createDataFrame([(i, "some words here, " * 30 * i) for i in range(30)], "doc_id bigint, text string"))
    for turn in range(4):
        def edit():
            if rng.random() < 0.3:
                return (0, 100_000, "")  # empties the text
            return (rng.randint(0, 9000), rng.randint(0, 9000), "new words, " * rng.choice([0, 1, 300]))

        edits = {i: [edit() for _ in range(rng.randint(0, 3))] for i in range(30)}
        made = spark.createDataFrame(list(edits.items()), "doc_id bigint, edits array<struct<start:int,end:int,text:string>>")
        rows = token_counts.with_edits(counted.join(made, "doc_id")).drop("edits").collect()
        for row in rows:
            assert row["n_tokens"] == len(encoder.encode_ordinary(row["text"])) == sum(row["segment_tokens"])
            assert sum(row["segment_chars"]) == len(row["text"]) and max(row["segment_chars"], default=0) < 1.1 * token_counts.SEGMENT_CHARS
        counted = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens bigint, segment_chars array<bigint>, segment_tokens array<bigint>, reencoded_chars bigint")


def test_a_small_edit_of_a_large_insert_encodes_little():
    encoder = byte_tokens.encoding(byte_tokens.default_ranks())
    text = "One line. " * 100
    tree = token_counts.CountTree.of(encoder, text)
    text, _ = tree.edit(encoder, text, 500, 500, "Inserted words. " * 20_000)
    text, done = tree.edit(encoder, text, 90_000, 90_001, "x")
    assert done < 3 * token_counts.SEGMENT_CHARS and tree.tokens == len(encoder.encode_ordinary(text))


def test_edits_of_odd_rows(odd, empty):
    edit = F.array(F.struct(F.lit(3).alias("start"), F.lit(9).alias("end"), F.lit("new ").alias("text")))
    edits = F.when(F.col("doc_id") != 6, edit)
    encoder = byte_tokens.encoding(byte_tokens.default_ranks())
    for row in token_counts.with_edits(token_counts.with_count_trees(odd).withColumn("edits", edits)).collect():
        assert row["n_tokens"] == len(encoder.encode_ordinary(row["text"])) == sum(row["segment_tokens"])
    assert token_counts.with_edits(token_counts.with_count_trees(empty).withColumn("edits", edits)).count() == 0


def test_weak_labels_find_bad_texts(spark):
    rng = random.Random(3)
    words = ["river", "town", "sand", "people", "night", "house", "green", "over", "the", "and", "of", "walks"]
    rows = []
    for i in range(400):
        kind = i % 8 if i % 8 < 3 else 3
        chosen = [rng.choice(words) + str(rng.randint(1, 99)) * (rng.random() < 0.5) for _ in range(120)]
        text = {  # the first three are corrupted on purpose
            0: "*** ".join(chosen), 1: "!! ".join(chosen).upper(), 2: " ".join(chosen[:6] * 20),
            3: ". ".join(" ".join(chosen[j : j + 9]).capitalize() for j in range(0, 120, 9)) + ".",
        }[kind]
        rows.append((i, text, kind == 3))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, good boolean")
    weights = weak_quality.fit(docs.where("doc_id < 300"))
    held_out = weak_quality.with_quality(docs.where("doc_id >= 300"), weights)
    right = held_out.where((F.col("quality") >= 0.5) == F.col("good")).count()
    assert right >= 95


def test_copies_of_one_text_do_not_crowd_out_the_sample(spark, monkeypatch):
    monkeypatch.setattr(weak_quality, "SAMPLE_ROWS", 200)
    rows = [(i, CLEAN * 5) for i in range(2000)]
    rows += [(i, f"{CLEAN}{CLEAN.replace('town', f'town{i}')}" * 3) for i in range(2000, 3000)]
    rows += [(i, f"*** BUY{i} !!! *** NOW{i} $$$ !!! " * 20) for i in range(3000, 4000)]  # junk made up for the test
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    scored = weak_quality.with_quality(docs, weak_quality.fit(docs))
    assert scored.where((F.col("quality") >= 0.5) != (F.col("doc_id") < 3000)).count() == 0


def test_copies_do_not_shrink_the_sample(spark, monkeypatch):
    monkeypatch.setattr(weak_quality, "SAMPLE_ROWS", 200)
    sizes, train = [], weak_quality.train
    monkeypatch.setattr(weak_quality, "train", lambda examples, target: sizes.append(len(examples)) or train(examples, target))
    weak_quality.fit(spark.range(10_000).select(F.concat(F.lit(CLEAN), F.greatest("id", F.lit(9_000))).alias("text")))
    assert 150 <= sizes[0] <= 200


def test_weak_quality_of_odd_rows(odd, empty):
    assert weak_quality.good_documents(odd).columns == odd.columns
    assert weak_quality.good_documents(empty).count() == 0


def test_shards_are_even_and_complete(odd, empty, spark):
    rows = spark.range(1003).repartition(7).withColumn("slot", F.lit("own"))
    sharded = sharding.shard_rows(rows, shards=5).toPandas()
    assert sorted(sharded["id"]) == list(range(1003))
    for _, shard in sharded.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard))) and len(shard) in (200, 201)
    assert sharding.shard_rows(odd).count() == len(ODD_DOCS)
    assert sharding.shard_rows(empty).count() == 0


def test_parts_of_a_shard_follow_the_size_of_its_rows(spark):
    text = F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(3_000)), lambda i: F.md5(F.concat(i.cast("string"), F.col("id").cast("string")))))
    wide = common.stored(spark.range(100).select("id", text.alias("text")), "wide")
    assert common.rows_within(spark.range(10).coalesce(1), 10) == 100_000
    assert 5 <= common.rows_within(wide, 100, megabytes=1) <= 20


def test_sizes_and_checksums_of_sharded_documents(spark, tmp_path):
    texts = [None, "", "é\n日本", "plain", "plain", "x" * 70_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in sharding.run_sharding(spark, str(tmp_path)).collect()}
    assert found == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}


def test_communication_matrix_margins_and_spread():
    matrix = np.array([sharding.communication_matrix([30, 0, 50], [27, 27, 26], seed) for seed in range(2000)])
    assert (matrix.sum(axis=2) == [30, 0, 50]).all() and (matrix.sum(axis=1) == [27, 27, 26]).all()
    cell = matrix[:, 0, 0]
    assert abs(cell.mean() - 30 * 27 / 80) < 0.2
    assert abs(cell.var() - 30 * 27 / 80 * (1 - 27 / 80) * 50 / 79) < 0.6


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:160] = 4 * vectors[100]  # more copies than a result holds, nearest to each other
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [None] * 16), (2060, [float("nan")] * 16), (2080, [1.0, 2.0])]
    rows.append(rows[20])
    found = neighbours.nearest_neighbours(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 20 == 0
    ).toPandas()
    hits = 0
    asked = range(0, 1500, 20)
    assert set(found["query_id"]) == set(asked)
    for query, got in found.sort_values("rank").groupby("query_id"):
        scores = (vectors.astype(float) * vectors[query].astype(float)).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        assert got["rank"].tolist() == list(range(1, 21))
        assert np.allclose(got["score"], scores[got["vec_id"]])
        hits += len(set(best) & set(got["vec_id"]))
    assert hits >= 0.9 * 20 * len(asked)
    copies = found[found["query_id"] == 120].sort_values("rank")["vec_id"].tolist()
    assert copies == [i for i in range(100, 121) if i != 120]


@pytest.mark.parametrize("rows", [0, 1, 5, 20, 21, 40])
def test_small_tables_give_enough_candidates(spark, rows):
    vectors = np.random.default_rng(rows).normal(size=(rows, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = Counter(r["query_id"] for r in neighbours.nearest_neighbours(table, F.lit(True)).collect())
    assert found == Counter({i: min(rows - 1, 20) for i in range(rows)})


def test_large_buckets_are_searched_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PIECE_ROWS", 30)
    monkeypatch.setattr(neighbours, "MEASURED_QUERIES", 10)
    rng = np.random.default_rng(5)
    vectors = np.ones((700, 8)) + 0.01 * rng.normal(size=(700, 8))  # all in a few buckets
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 7 == 0)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = {(i, int(j)) for i in range(0, 700, 7) for j in np.argsort(-scores[i])[:20]}
    assert len(best & {(r["query_id"], r["vec_id"]) for r in found.collect()}) >= 0.9 * len(best)


def test_language_model_beats_counts_on_new_texts(spark):
    rng = random.Random(4)
    follow = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}

    def text():
        words = ["a"]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words).upper()

    texts = [text() for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(600, None), (601, "new words")], "doc_id bigint, text string")
    model = language_model.LanguageModel.fit(docs.where("doc_id < 500"))
    scored = model.score(docs).toPandas().set_index("doc_id")
    counts = Counter(w for t in texts[:500] for w in language_model.tokens(t))
    total = sum(counts.values()) + len(counts) + 1
    for i in (3, 550, 600, 601):
        words = language_model.tokens(texts[i] if i < 600 else {601: "new words"}.get(i))
        assert math.isclose(scored["base_score"][i], sum(math.log10((counts[w] + 1) / total) for w in words))
        assert scored["n_known"][i] == sum(w in counts for w in words)
    held_out = scored.loc[500:599]
    assert held_out["score"].sum() > 0.9 * held_out["base_score"].sum()


def test_predictions_sum_to_one():
    rng = np.random.default_rng(6)
    shape = (language_model.FACTORS, 1 << language_model.ROW_BITS, language_model.BRANCHES)
    weights = rng.normal(size=shape).astype(np.float32)
    spelled = np.full(language_model.LEAVES, 500.0)
    vocabulary = language_model.Vocabulary(np.arange(300), np.arange(300, 0, -1), np.full(300, 4_000), spelled * 100)
    leaves = np.arange(language_model.LEAVES)
    context = np.tile(np.array([[12345], [678]], dtype=np.uint64), len(leaves))
    chances = np.exp(language_model.predictions(weights, vocabulary.offsets(), context, leaves))
    assert math.isclose(chances.sum(), 1, rel_tol=1e-4)


def test_language_model_scores_equal_a_plain_sum(spark, monkeypatch):
    """Word by word: the chance of its leaf after the two words before it, times its share of the leaf."""
    monkeypatch.setattr(language_model, "COUNTED", 300)  # so that the counts of rare words come from a join
    rng = random.Random(8)
    words = [f"w{i}{'aeiou'[i % 5]}" for i in range(700)]
    texts = [" ".join(words[int(700 * rng.random() ** 3)] for _ in range(40)) for _ in range(120)]
    model = language_model.LanguageModel.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    counts = Counter(w for t in texts for w in language_model.tokens(t))
    head = {int(h): i for i, h in enumerate(model.vocabulary.words[np.argsort(model.vocabulary.order)][:256])}

    def number(word):
        return int(language_model.word_hashes([word])[0])

    def leaf(word):
        return head.get(number(word), int(language_model.spelled_leaves(language_model.endings([word]))[0]))

    sizes = Counter({i: 1 for i in range(256, language_model.LEAVES)})
    for word, n in counts.items():
        sizes[leaf(word)] += n + 1
    offsets = model.vocabulary.offsets()
    new = texts[3] + " never seen " + texts[5]
    said, expected = language_model.tokens(new), 0.0
    _, _, _, features = model.vocabulary.look_up([said])
    context = language_model.contexts(features, np.array([len(said)]))
    for i, word in enumerate(said):
        place = leaf(word)
        chance = language_model.predictions(model.weights, offsets, context[:, i : i + 1], np.array([place]))[0]
        expected += chance / math.log(10) + (0 if place < 256 else math.log10((counts[word] + 1) / sizes[place]))
    found = model.score(spark.createDataFrame([(new,)], "text string")).first()
    assert math.isclose(found["score"], expected, rel_tol=1e-5)
    assert found["n_known"] == sum(w in counts for w in said) == len(said) - 2


def test_language_model_of_odd_rows(odd, empty):
    model = language_model.LanguageModel.fit(odd)
    assert model.score(odd).count() == len(ODD_DOCS)
    assert language_model.LanguageModel.fit(empty).score(odd).where("score < 0").count() == len(ODD_DOCS)


PAGE = """<html class="no-ads"><head><title>T</title></head><body><header>Site</header><nav><li>Menu</nav>
<article><header><h1>Storm &amp; sea</h1></header><p>One<br>two <b>a &lt; b</b> c<div class="cookie-notice">OK?</div>
<p class="advert">Buy</p><ul><li>first<li>second</ul><script>if (a < b) "</p>"</script><form>Mail</form>
<section class="comments"><p>Nice!</p></section></article><aside>More</aside><footer>&copy; us"""


def test_page_text_drops_named_noise():
    assert page_text.text_of(PAGE, None) == "Storm & sea\nOne two a < b c\nfirst\nsecond"
    assert page_text.text_of(None, None) == page_text.text_of("", [1]) == ""


STORY = "The river rose over night and the people carried sand."


@pytest.mark.parametrize("start", [
    '<div class="layout has-sidebar">', '<article class="post category-social">', '<div class="overflow-hidden">',
    '<article title="The hidden city">', '<form action="/page.aspx">', '<div class="social">',
])
def test_page_text_keeps_the_subject_under_any_name(start):
    noise = '<p hidden>Not shown</p><div class="site-footer">Call us</div>'
    assert page_text.text_of(f"<body>{start}<p>{STORY}</p>{noise}", None) == STORY


def test_page_text_of_a_short_article_has_no_long_noise():
    page = f'<div class="ad">{STORY}</div><article>Short news</article><footer>{STORY}</footer>'
    assert page_text.text_of(page, None) == "Short news"


def test_page_text_keeps_what_stands_around_articles():
    page = f"<main><h1>Title</h1><p>Lead</p><article><p>{STORY}</p></article></main>"
    assert page_text.text_of(page, None) == f"Title\nLead\n{STORY}"
    page = f"<div><p>{STORY}</p></div><article>Teaser</article>"
    assert page_text.text_of(page, None) == f"{STORY}\nTeaser"


@pytest.mark.parametrize("noise", [
    '<div id="comments">{}</div>', '<div class="sidebar"><p>{}</p></div>', '<div class="cookie-banner">{}</div>',
    '<p>Seen by many <span class="advert">{}</span></p>',
])
def test_long_noise_goes_beside_a_short_story(noise):
    page = f"<body><div><h1>Flood</h1><p>{STORY}</p></div>{noise.format('I think so too, it was a long night. ' * 20)}</body>"
    assert page_text.text_of(page, None) in (f"Flood\n{STORY}", f"Flood\n{STORY}\nSeen by many")
    assert page_text.text_of(f"<form>{page}</form><p>All rights are with the town.</p>", None).startswith(f"Flood\n{STORY}")


def test_templates_that_change_a_little_are_removed(spark):
    towns = ["Ash", "Birch", "Cedar", "Elm", "Fir", "Hazel", "Larch", "Maple", "Oak", "Pine"]
    months = ["May", "June", "July"]

    def page(i):
        menu = "".join(f"<li>{'Now: ' * (n == i % 10)}{t} and around</li>" for n, t in enumerate(towns))
        story = f"<p>Day {i}: {towns[i % 10]}{i} met {towns[i * 7 % 10]}{i * 3} at bridge{i}, and all of quarter{i % 7} came to see{i}.</p>" * (1 + i % 3)
        return f"<body><div class=a><ul>{menu}</ul></div><div class=b>{story}</div><div class=c>Call us any time. Changed on {i} {months[i % 3]}</div>"

    rows = [(i, f"https://x.example/{i}", page(i), "own", "own") for i in range(30)]
    found = page_text.with_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, paths string"))
    assert found.columns == ["page_id", "url", "html", "host", "paths", "text"]
    for row in found.collect():
        assert row["host"] == row["paths"] == "own"
        assert len(row["text"].split("\n")) == 1 + row["page_id"] % 3 and row["text"].startswith(f"Day {row['page_id']}:")


def test_site_template_is_learned_from_its_pages(spark):
    # The second branch has no telling name; only its repetition shows that it is template.
    page = "<body><div class=a><p>Story {0} of the day {0}.</p></div><div class=b><p>Call us any time</p></div>"
    rows = [(i, f"https://x.example/{i}", page.format(i)) for i in range(20)]
    rows += [(20, "https://y.example/", page.format(1)), (21, None, None), (22, "https://x.example/e", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    texts = {r["page_id"]: r["text"] for r in page_text.with_main_text(pages).collect()}
    assert texts[3] == "Story 3 of the day 3."
    assert texts[20] == "Story 1 of the day 1.\nCall us any time"
    assert texts[21] == texts[22] == ""
    assert page_text.with_main_text(pages.limit(0)).count() == 0



def test_copies_of_one_article_do_not_make_its_site_a_template(spark):
    page = "<article><header><h1>Title {0}</h1></header><p>Story {0} of the day {0}.</p><ul><li>Fact {0}</ul></article>"
    rows = [(i, f"https://x.example/{i}", page.format(max(i, 30))) for i in range(40)]
    texts = page_text.with_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    for row in texts:
        n = max(row["page_id"], 30)
        assert row["text"] == f"Title {n}\nStory {n} of the day {n}.\nFact {n}"


def test_large_site_templates_are_not_sent_to_every_task(spark):
    pages = spark.createDataFrame([(1, "https://x.example/", PAGE)], "page_id bigint, url string, html string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1")  # byte, so that any template is large
    try:
        plan = page_text.with_main_text(pages)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
