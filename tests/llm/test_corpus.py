"""Corpus operators against brute force, on small made-up documents with odd rows."""

import base64
import hashlib
import math
import os
import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from fleetlens.llm import bpe, chat, copies, language_model, mixing, neighbours, passages, pseudonyms, quality, unigram

SCHEMA = "doc_id bigint, text string, source string, kept string, ids string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return (text or "").encode().lower().decode()


def made_up_rows():
    rng = np.random.default_rng(7)
    word = lambda: "".join(rng.choice(list("abcdeé"), 3))
    long = [word() for _ in range(400)]
    near = [*long[:200], "changed", *long[201:]]
    texts = [" ".join(long), " ".join(near), " ".join(long).upper(), "x " + " ".join(long[50:90]), None, "", "  \n\t ", "one", "ONE", "É é", "a\x1cb a b"]
    texts += [" ".join(word() for _ in range(60)) + "\nshared line of the host\n" + " ".join(word() for _ in range(9)) for _ in range(30)]
    rows = [(i, text, None if i == 3 else f"host{i % 2}", "old", "old") for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, "no id", None, None, None), (7, "another text of this id", "host1", None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_exact_copies(docs, rows, empty):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = groups[lower(text)]
        keep = max(ids, key=lambda i: -1 if i is None else i)
        want[doc_id, keep, len(ids), keep == doc_id, hashlib.sha256(lower(text).encode()).hexdigest()] += 1
    assert bag(copies.copy_report(docs)) == want
    left = copies.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert copies.drop_exact_copies(empty).count() == 0


def test_text_statistics(docs, rows, empty):
    want = Counter()
    for doc_id, text, *_ in rows:
        words = WORDS.findall(text or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count, lines = Counter(runs), [x for x in (text or "").split("\n") if WORDS.search(x)]
        covered = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)}
        want[doc_id, len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text or ""), len(lines) - len(set(lines)), len(covered)] += 1
    assert bag(quality.quality_report(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
    assert quality.keep_quality(empty).count() == 0


def test_repeated_words(spark):
    df = spark.createDataFrame([(1, "a b c d a b c d x y", "h"), (2, "a a a a a", "h"), (3, "#a $b\n#a $b\n\n \n", "h")], "doc_id int, text string, source string")
    found = {r.doc_id: (r.n_repeat_words, r.n_dup_lines, r.n_symbols) for r in quality.text_statistics(df).collect()}
    assert found == {1: (8, 0, 0), 2: (5, 0, 0), 3: (0, 1, 4)}


def test_boilerplate_lines_go_and_depleted_documents_too(docs):
    rules = quality.QualityRules(min_words=1, min_documents=10, max_share=0.3, max_removed=0.5)
    judged = {r.doc_id: r for r in quality.judge_quality(docs, rules).filter("doc_id > 10").collect()}
    assert all(r.removed_words == 5 and "shared line" not in r.clean_text and r.kept for r in judged.values())
    strict = quality.QualityRules(min_words=1, min_documents=10, max_share=0.3, max_removed=0.01)
    assert not quality.judge_quality(docs, strict).filter("doc_id > 10 and kept").count()


def test_boilerplate_of_a_small_share_goes(spark):
    # Made-up documents: 2% of a large host hold a line, 30% of a small one, and 4 documents quote another.
    line = lambda i: "quoted by few" if i < 4 else "menu of the site" if i % 50 == 0 or i >= 2000 and i % 10 < 3 else f"own {i}"
    rows = [(i, f"text {i}\n{line(i)}", "large" if i < 2000 else "small") for i in range(2030)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    cleaned = {r.doc_id: r.clean_text for r in quality.judge_quality(df).filter("removed_words > 0").collect()}
    assert cleaned == {i: f"text {i}" for i in range(2030) if line(i) == "menu of the site"}


def test_removed_words_are_those_missing_from_the_clean_text(spark):
    # Made-up documents: a shared line once, several times in other spellings, in copies of a text, and without a host.
    shared = ["Menu of the site", "  MENU of\tthe  site\r", "menu of the site\u00a0Ä"]
    rows = [(i, "\n".join([f"own text {i % 40}", *shared[: i % 4], " ", shared[0] * (i % 2)]), None if i % 3 else "h") for i in range(200)]
    rows += [*rows[:20], (None, None, None), (1, "", "h"), (2, " \n\n", None)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    judged = quality.judge_quality(df, quality.QualityRules(min_words=1)).collect()
    assert len(judged) == len(rows) and {r.removed_words for r in judged} == {0, 8, 16}
    assert all(r.removed_words == r.n_words - len(WORDS.findall(r.clean_text)) for r in judged)


def test_the_quality_report_moves_no_text(docs):
    plan = quality.quality_report(docs)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "Join LeftOuter" in line)
    assert "n_words#" in plan[at + 1] and " text#" not in plan[at + 1]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_groups(docs, rows, width, percent, empty):
    sets = []
    for _, text, *_ in rows:
        words = WORDS.findall(lower(text))
        sets.append({tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [row[0] for row in rows]
    least = lambda g: min((i for i, x in zip(ids, group, strict=True) if x == g and i is not None), default=None)
    want = Counter((i, len(s), least(g)) for i, s, g in zip(ids, sets, group, strict=True))
    assert bag(neighbours.near_groups(docs, width, percent)) == want
    assert neighbours.near_groups(empty, width, percent).count() == 0


def test_groups_larger_than_a_block(docs, monkeypatch):
    whole = bag(neighbours.near_groups(docs))
    monkeypatch.setattr(neighbours, "BLOCK_SHINGLES", 500)
    assert bag(neighbours.near_groups(docs)) == whole


def test_a_set_within_one_of_twice_its_size(spark):
    words = [f"w{i}" for i in range(200)]
    df = spark.createDataFrame([(1, " ".join(words[:100])), (2, " ".join(words))], "doc_id int, text string")
    assert {r.component_id for r in neighbours.near_groups(df, width=1, percent=50).collect()} == {1}


def test_near_texts_that_share_an_id_with_others(spark):
    # Made-up texts: ids below 10 have an unrelated text too.
    text = lambda name, last: " ".join([*(f"{name}{k}" for k in range(60)), last])
    rows = [row for i in range(10) for row in [(i, text(f"other{i}x", "a")), (i, text(f"near{i}x", "a")), (100 + i, text(f"near{i}x", "b"))]]
    groups = neighbours.near_groups(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1))
    assert {r.doc_id: r.component_id for r in groups.filter("doc_id >= 100").collect()} == {100 + i: i for i in range(10)}


def test_repeated_rows_are_no_copies_of_each_other(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id int, text string").coalesce(1)
    assert sorted((r.doc_id, r.n_removed) for r in passages.repeat_report(df).collect()) == [(1, 0), (1, 0), (2, 30)]


def test_repeated_passages(docs, rows, empty):
    first, want = {}, Counter()
    text_keys = {r.text: r.k for r in docs.select("text", F.xxhash64("text").alias("k")).collect()}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, text_keys[r[1]])):
        words = WORDS.findall(text or "")
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            place = (doc_id, text, i)
            if first.setdefault(tuple(words[i : i + 20]), place) != place:
                keep[i : i + 20] = [False] * 20
        kept = " ".join(w for w, k in zip(words, keep, strict=True) if k)
        want[doc_id, len(words), len(words) - sum(keep), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert bag(passages.repeat_report(docs)) == want
    assert passages.repeat_report(empty).count() == 0


def test_a_dominant_phrase_does_not_fill_a_bucket(spark, monkeypatch):
    """Made-up texts that hold one phrase in every window."""
    monkeypatch.setattr(passages, "FREQUENT_PART", 100)
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 4))
    texts = [" ".join(part for _ in range(30) for part in ("of the said party", *(word() for _ in range(9)))) for _ in range(20)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, texts[3]])], "doc_id int, text string")
    frequent = passages.frequent_runs(docs)
    phrase = passages.windows(passages.word_hashes(pa.array("of the said party".split())), passages.RUN)
    assert phrase[0] in frequent
    hashes = passages.word_hashes(pa.array(" ".join(texts).split()))
    share = lambda least: np.unique(least, return_counts=True)[1].max() / len(least)
    assert share(passages._minimisers(hashes, 20, frequent)) < 0.005
    found = {r.doc_id: r.n_removed for r in passages.repeat_report(docs).collect()}
    assert found == {i: 0 for i in range(20)} | {20: len(texts[3].split())}


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model(docs, rows, empty, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    texts = [(i, ["", *WORDS.findall(lower(t)), ""]) for i, t, *_ in rows]
    counts = Counter()
    for i, words in texts:
        if i is not None and i % 3:
            counts.update(tuple(words[at - n : at]) for n in range(1, order + 1) for at in range(max(n, 2), len(words) + 1))
    alone = [n for gram, n in counts.items() if len(gram) == 1]
    total, prior = sum(alone) + len(alone) + 1, language_model.PRIOR

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / total
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    want = []
    for i, words in texts:
        read = words[1:]
        score = sum(math.log10(chance(tuple(words[max(at - order, 0) : at]))) for at in range(2, len(words) + 1))
        want.append((-1 if i is None else i, len(read), sum(counts[w,] > 0 for w in read), sum(math.log10(chance((w,))) for w in read), score))
    got = language_model.score_texts(docs, F.col("doc_id") % 3 != 0, order).select(F.coalesce("doc_id", F.lit(-1)), "n_tokens", "n_known", "base_score", "score").collect()
    assert np.allclose(sorted(map(tuple, got)), sorted(want))
    assert language_model.score_texts(empty, F.lit(True), order).count() == 0


def test_a_longer_context_predicts_unseen_texts_better(spark):
    """Made-up texts in which two words together tell the next one, and one alone does not."""
    rng = np.random.default_rng(3)
    texts = []
    for i in range(300):
        words = [0, 1]
        while len(words) < 400:
            words.append((words[-2] * 3 + words[-1] * 5 + int(rng.random() < 0.1)) % 11)
        texts.append((i, " ".join(f"w{x}" for x in words)))
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    held_out = lambda order: language_model.score_texts(docs, F.col("doc_id") % 5 != 0, order).filter("held_out").agg(F.sum("score")).first()[0]
    assert held_out(3) > 0.5 * held_out(2)


def test_byte_pair_encoding(docs, rows, empty):
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in open(bpe.default_ranks(), "rb"))}
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, bpe.default_ranks())
    assert Counter((r.doc_id, r.text, tuple(r.ids)) for r in encoded.collect()) == Counter((i, t, tuple(reference.encode_ordinary(t or ""))) for i, t, *_ in rows)
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in bpe.decode(encoded, bpe.default_ranks()).collect())
    assert bpe.encode(empty, bpe.default_ranks()).count() == 0
    for text in ("a" * 5000, "!?" * 3000, "\n \n  x", "日本語" * 50):
        assert np.concatenate([bpe.merge_pieces(m.encode(), ranks) for m in bpe._Encoder(ranks).matches(text)]).tolist() == reference.encode_ordinary(text)


def test_short_and_long_matches_encode_alike():
    ranks = bpe.load_ranks(open(bpe.default_ranks()).read().splitlines())
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(3)
    for letters in ("aehinorst", "ab", "éüñaeost", "日本語の人"):
        for n in range(1, 2 * bpe.SHORT):
            word = "".join(rng.choice(list(letters), n))
            assert bpe.merge_pieces(word.encode(), ranks) == reference.encode_ordinary(word)


def test_words_take_few_steps_to_encode():
    ranks = bpe.load_ranks(open(bpe.default_ranks()).read().splitlines())
    steps = 0

    def count(frame, event, arg):
        nonlocal steps
        steps += event == "line"
        return count

    word, before = b" toerorered", sys.gettrace()
    sys.settrace(count)
    try:
        ids = bpe.merge_pieces(word, ranks)
    finally:
        sys.settrace(before)
    assert len(ids) > 1 and steps < 10 * len(word)


def test_token_counts(docs, rows):
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_file=unigram.default_model())
    reference = Tokenizer(models.Unigram([(vocabulary.id_to_piece(i), vocabulary.get_score(i)) for i in range(vocabulary.get_piece_size())], 0, True))
    parts = lambda text: re.findall("▁*[^▁]+|▁+", "▁" + text.replace(" ", "▁")) if text else []
    want = Counter((i, sum(len(reference.encode(part).ids) for part in parts(t))) for i, t, *_ in rows)
    assert bag(unigram.count_tokens(docs, unigram.default_model()).select("doc_id", "n_tokens")) == want
    assert os.path.exists(unigram.default_model())


def test_pseudonyms(spark):
    # Made-up personal data: a test card number, reserved telephone numbers and addresses.
    text = "card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112; (555) 555-0100, 192.0.2.7, 2024-02-29, 2023-02-29, ann.7@example.com"
    df = spark.createDataFrame([(1, text), (2, "Call (555) 555-0100."), (3, None), (4, "")], "doc_id int, text string")
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(df, "key").collect()}
    new = found[1].text
    assert "4111 1111" not in new and "4111111111111112" in new and "2023-02-29" in new and "2024-02-29" not in new and "ann.7@" not in new
    phone = re.search(r"\(\d{3}\) \d{3}-\d{4}", new)[0]
    assert phone in found[2].text and phone != "(555) 555-0100"
    cards = re.search(r"card ([\d ]{19}) or (\d{16})", new)
    assert cards[1].replace(" ", "") == cards[2]
    assert found[1].n_replaced == 6 and found[3].text is None and found[4].n_replaced == 0


def test_forms_of_telephone_numbers_and_dates(spark):
    # Made-up personal data: reserved telephone numbers and arbitrary dates.
    same = ["(415) 555-0132", "415-555-0132", "415.555.0132", "+1 415 555 0132", "+14155550132", "1-415-555-0132"]
    others = ["+49 30 1234567", "+44 (0)20 7946 0958", "+4915112345678", "03/14/2024", "3/14/2024", "14/03/2024", "2024/03/14", "2024-03-14"]
    kept = ["13/14/2024", "02/30/2023", "+83 30 1234567", "115-555-0132", "4155550132", "1/2/3", "/2024/03/14/"]
    df = spark.createDataFrame([(x, f"on {x}, or") for x in same + others + kept], "value string, text string")
    found = {r["value"]: (r.text[3:-4], r.n_replaced) for r in pseudonyms.pseudonymise(df, "key").collect()}
    assert all(found[x] == (x, 0) for x in kept)
    assert all(found[x][0] != x and found[x][1] == 1 for x in same + others)
    assert len({re.sub(r"\D", "", found[x][0])[-10:] for x in same}) == 1 and re.fullmatch(r"[2-9]\d\d-[2-9]\d\d-\d{4}", found[same[1]][0])
    assert found["+49 30 1234567"][0].startswith("+49 ") and found["+44 (0)20 7946 0958"][0].startswith("+44 (0)")
    month, day, year = found["03/14/2024"][0].split("/")
    assert found["2024-03-14"][0] == f"{year}-{month}-{day}" and found["3/14/2024"][0] == f"{int(month)}/{int(day)}/{year}"


def test_slash_dates_stay_different(spark):
    days = spark.range(1500).select(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    texts = days.select(F.explode(F.array(F.date_format("day", "MM/dd/yyyy"), F.date_format("day", "dd/MM/yyyy"))).alias("text")).distinct()
    new = pseudonyms.pseudonymise(texts, "key").cache()
    assert new.select("text").distinct().count() == texts.count() == new.filter("n_replaced = 1").count()


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(1000).select(F.array(F.floor(F.col("id") / 100), F.floor(F.col("id") / 10) % 10, F.col("id") % 10).cast("array<int>").alias("x"))
    assert pairs.select(pseudonyms.permute(F.col("x"), F.array_repeat(F.lit(10), 3), "k").alias("y")).distinct().count() == 1000


def test_chats(spark):
    # Made-up turns.
    turns = [(1, 0, "assistant", "a"), (1, 1, "user", "b"), (1, 2, "user", "c"), (2, 0, "user", "u"), (2, 1, None, "v"), (2, 1, None, "v"), (None, None, "user", None), (3, 0, "system", "<|end|>")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.format_chats(df).collect()}
    assert found[1].cost == 3 and found[1].n_relabelled + found[1].n_merged + found[1].n_inserted == 2
    assert found[2].rendered == "<|user|>\nu<|end|>\n<|assistant|>\nv<|end|>\n"
    assert found[None].n_turns == 1 and "< |end|>" in found[3].rendered
    blocks = chat.format_chats(df, block_turns=1).groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "rendered"))), lambda x: x["rendered"]), "").alias("whole"))
    assert {r.conv_id: r.whole for r in blocks.collect()} == {k: r.rendered for k, r in found.items()}


def test_copies_do_not_displace_other_labelled_texts(spark):
    # Made-up labelled texts; the one that comes first is there 100 times more.
    rows = [(f"{'red green' if i % 2 else 'one two'} {i}", "colour" if i % 2 else "number") for i in range(40)]
    df = spark.createDataFrame(rows, "text string, domain string")
    copies_too = df.union(df.orderBy(F.xxhash64("text")).limit(1).crossJoin(spark.range(100)).drop("id"))
    fit = lambda labelled: mixing.fit_domains(labelled, ["colour", "number"], sample=20)
    assert fit(df).any() and np.allclose(fit(copies_too), fit(df))


def test_mixing_reaches_its_targets(spark, empty):
    # Made-up domains with words of their own.
    rng = np.random.default_rng(3)
    text = lambda words: " ".join(rng.choice(words, 40))
    rows = [(i, text(["red", "green", "the", "of"]) if i % 4 else text(["one", "two", "the", "of"]), "colour" if i % 4 else "number") for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id int, text string, domain string")
    rates = mixing.document_rates(df.filter("doc_id >= 400").drop("domain"), df.filter("doc_id < 400"), {"colour": 0.4, "number": 0.6})
    judged = rates.join(df.select("doc_id", "domain"), "doc_id")
    assert judged.filter((F.col("chances")[0] > 0.5) == (F.col("domain") == "colour")).count() >= 390
    totals = rates.select(*(F.sum(F.col("n_tokens") * F.col("rate") * F.col("chances")[k]) / F.sum("n_tokens") for k in range(2))).first()
    assert np.allclose(totals, [0.4, 0.6], atol=0.02) and rates.filter("rate < 0").count() == 0
    assert mixing.mix_documents(empty, df, {"colour": 1.0}).count() == 0


def test_long_run_of_host_labels(spark):
    """A made-up text that is nearly an address, a megabyte long, beside an ordinary address."""
    text = "write to x@" + "a." * 500_000 + " or to jane.doe@mail.example.org"
    found = pseudonyms.pseudonymise(spark.createDataFrame([(1, text, "mine")], "doc_id int, text string, _found string"), "key").first()
    assert found["n_replaced"] == 1 and found["_found"] == "mine"
    assert found["text"].startswith("write to x@a.a.") and "jane.doe" not in found["text"] and found["text"].endswith("@mail.example.org")
    with pytest.raises(ValueError, match="secret key"):
        pseudonyms.pseudonymise(spark.createDataFrame([(1, "a")], "doc_id int, text string"), "")


def test_counts_beyond_32_bits():
    """Two blocks that each hold a word three billion times."""
    keys, counts = language_model._pack(np.array([7, 9], np.uint64)), language_model._pack_counts(np.array([3_000_000_000, 1]))
    asked = pa.table({"block": [0, 1], "gram": [1, 1], "keys": [keys, keys], "counts": [counts, counts]})
    for answer in language_model._answer(asked)["counts"].to_pylist():
        assert language_model._counts(answer).tolist() == [6_000_000_000, 2]


def test_counts_travel_without_their_ngrams():
    """Two blocks that share every n-gram get its count in far less room than the question took."""
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 63, 20_000).astype(np.uint64))
    column = [language_model._pack(keys)] * 2
    asked = pa.table({"block": [0, 1], "gram": [1, 1], "keys": column, "counts": [language_model._pack_counts(np.ones(len(keys), np.int64))] * 2})
    size = lambda table: sum(len(x) for column in table.columns if column.type == pa.binary() for x in column.to_pylist())
    assert 4 * size(language_model._answer(asked)) < size(asked)


def test_texts_without_copies_stay_where_they_are(spark):
    """Only texts that may be copies are moved, even if the table of copies is too large to send to every task."""
    texts = spark.range(200, numPartitions=4).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.greatest("id", F.lit(3))).alias("text"))
    docs = texts.withColumn("place", F.spark_partition_id()).localCheckpoint()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        left = copies.drop_exact_copies(docs).withColumn("now", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(row.doc_id for row in left) == list(range(3, 200))
    assert len({(row.place, row.now) for row in left if row.doc_id > 3}) == 4


CLASHING = ["_size", "_host", "_text", "_key", "_drop", "text_key", "runs", "n_words", "rate", "_rows", "node", "component"]


def test_columns_named_like_own_ones_pass_through(docs, rows, spark):
    """Every operator that keeps rows returns their other columns as they were, whatever their names."""
    given = docs.select("doc_id", "text", "source", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in CLASHING))
    labelled = spark.createDataFrame([("word", "a"), ("other", "b")], "text string, domain string")
    same = F.lit(True)
    for name in CLASHING:
        same = same & F.col(name).eqNullSafe(F.concat(F.lit(name), F.col("doc_id").cast("string")))
    operators = [quality.keep_quality, copies.drop_exact_copies, neighbours.drop_near_copies, lambda df: mixing.mix_documents(df, labelled, {"a": 0.5, "b": 0.5})]
    for operator in operators:
        found = operator(given)
        assert found.columns == given.columns and found.count() and found.filter(~same).count() == 0
    cleaned = passages.remove_repeats(given.drop("n_words"))
    assert cleaned.columns == [*given.drop("n_words").columns, "clean_text", "n_words", "n_removed"] and cleaned.count() == len(rows)


def test_sample_of_labelled_texts_is_the_one_that_is_fitted(docs, spark):
    labels = docs.filter("doc_id is not null").select("doc_id").distinct().withColumn("domain", F.when(F.col("doc_id") % 2 == 0, "even").when(F.col("doc_id") % 3 == 0, "odd"))
    few = mixing.sample_labelled(docs, labels, 12)
    texts = docs.select("doc_id", "text").join(labels, "doc_id").drop("doc_id")
    assert few.select("text", "domain").distinct().count() == 12
    assert np.array_equal(mixing.fit_domains(few, ["even", "odd"], 12), mixing.fit_domains(texts.filter("domain is not null"), ["even", "odd"], 12))


def test_marked_rows_hold_every_key(spark):
    from fleetlens.llm.text import marked

    rows = spark.range(20_000).select("id", F.lit("x").alias("other"))
    keys = rows.filter("id % 100 = 3").select(F.xxhash64("id"))
    found = marked(rows, F.xxhash64("id"), keys)
    assert found.columns == ["id", "other", "marked"] and found.count() == 20_000
    assert found.filter("marked and id % 100 = 3").count() == 200 and found.filter("marked").count() < 300
    assert marked(rows, F.xxhash64("id"), keys.limit(0)).filter("marked").count() == 0
