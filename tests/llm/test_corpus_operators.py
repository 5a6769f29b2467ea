"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import math
import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from pricelens.llm import decontaminate, language, main_text, near_text, near_vectors, packing, suffix_tree, surrogates, token_counts, toxicity

SYLLABLES = ["ka", "lo", "mi", "ren", "tas", "vo", "shu", "pel", "dor", "ni"]
ODD_TEXTS = [None, "", "   ", "...", "x", "\n\t", "ÉÀ ß", "word " * 30_000]


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts):
    """A table with a clashing extra column and a column without any value."""
    return spark.createDataFrame([(i, t, "extra", None) for i, t in enumerate(texts)], "doc_id long, text string, score string, rep string")


def smallest_reachable(ids, links):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {i: top(i) for i in ids}


@pytest.fixture(scope="module")
def copies():
    """Base texts with lightly and heavily edited copies, one large group of them, and exact copies."""
    rng = random.Random(5)
    texts = []
    for group in [70] + [4] * 12:
        base = prose(rng, 90).split()
        for _ in range(group):
            edited = base.copy()
            for at in rng.sample(range(len(base)), rng.randint(0, 7)):
                edited[at] = prose(rng, 1)
            texts.append(" ".join(edited))
    return texts + texts[:5] + ODD_TEXTS + ["two words", "Two  words"]


def test_near_documents_match_brute_force(spark, copies):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {i: shingles(t) for i, t in enumerate(copies)}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    rows = near_text.near_duplicates(documents(spark, copies)).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_documents_with_repeated_and_missing_ids(spark):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    rows = [(7, text), (7, text), (7, "something else that shares the id"), (None, text), (None, "no copy of this one has an id"), (9, text + " more")]
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in found) == [
        ("7", "7", True)] * 3 + [("9", "7", False), ("None", "7", False), ("None", "None", False)]


def test_near_documents_of_an_empty_table(spark):
    assert near_text.near_duplicates(documents(spark, [None]).limit(0)).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base + rng.normal(scale=0.12, size=base.shape), base[:5] * 3, base[:5]])
    rows = [(i, [float(x) for x in v], int(i % 30 % 2)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    table = spark.createDataFrame(rows + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)],
                                  "vec_id long, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if rows[a][2] == rows[b][2] and units[a] @ units[b] >= 0.98]
    degree, expected = Counter(i for link in links for i in link), smallest_reachable(range(len(rows)), links)
    found = {r.vec_id: r for r in near_vectors.near_duplicates(table, lists=4).collect()}
    assert len(found) == table.count() and links
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id) == (degree[i], expected[i])
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(1000, 1006), 2000])


def test_languages_of_held_out_documents(spark, small):
    table = spark.read.parquet(os.path.join(small, "documents.parquet"))
    held_out = F.col("doc_id") % 5 == 0
    dictionaries = language.learn_dictionaries(table.where(~held_out))
    rows = language.identify(table.where(held_out), dictionaries).select("lang", "lang_pred", "rejected").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert np.mean([r.rejected for r in rows]) < 0.05
    odd = language.identify(documents(spark, ODD_TEXTS), dictionaries).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:4]] == ["und"] * 4 and all(0 <= r.score <= 1 for r in odd)


def edit_distance_in(item, passage):
    row = [0] * (len(passage) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(passage, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_passage_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        item, passage = ("".join(rng.choices("ab c", k=rng.randint(1, n))) for n in (12, 40))
        assert decontaminate.passage_distance(item, passage) == edit_distance_in(item, passage)


def test_benchmark_items_with_few_edits_are_found(spark):
    rng = random.Random(3)
    items = [prose(rng, 25) for _ in range(6)]
    edited = items[1][:40] + "#" + items[1][42:90] + items[1][92:]
    texts = [f"{prose(rng, 40)} {items[0].upper()}  {prose(rng, 9)}", f"{prose(rng, 30)} {edited}", prose(rng, 80), *ODD_TEXTS]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(7, None), (8, "")], "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_ids) for r in found] == [(0, [0]), (1, [1])]


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def test_surrogates_keep_type_and_identity(spark):
    # Names, addresses and numbers are made up for the test.
    card = "4111 1111 1111 1111"
    texts = [f"Mr. Oren Tavish pays with {card}. Mail o.tavish7@post.example.com or call +1 (555) 010-2233, host 10.20.30.40.",
             f'Mrs Tavish: {card}, o.tavish7@post.example.com, token = "00ff00ff00ff"', *ODD_TEXTS]
    rows = surrogates.replace_entities(documents(spark, texts), "key", salts=3).orderBy("doc_id").collect()
    first, second = rows[0].text, rows[1].text
    for private in ("Oren", "Tavish", card, "o.tavish7", "010-2233", "10.20.30.40", "00ff00ff00ff"):
        assert private not in first + second
    made_up = first.split("with ")[1][:19]
    assert [c.isdigit() for c in made_up] == [c.isdigit() for c in card] and luhn(made_up) == luhn(card)
    assert made_up in second and first.split("Mail ")[1].split()[0] in second
    assert first.split()[2] == second.split()[1].rstrip(":")
    assert [r.text for r in rows[2:]] == ODD_TEXTS and rows[0].score == "extra"
    assert (rows[0].n_replaced, rows[2].n_replaced) == (5, 0)


def test_surrogates_cover_later_mentions_and_national_numbers(spark):
    # Names and numbers are made up for the test.
    texts = ["Dr. Oren Tavish called. Later Oren Tavish left; Tavish's car and Oren stayed. Tavishville too.",
             "Prof. Lumira's talk. Lumira spoke to Herr Dr. Kelvo, and Kelvo to Oren.",
             "Tel. 01 23 45 67 89, 030 1234567, 612 345 678, SSN 123-45-6789, DNI 12345678Z.", "In 2019 we sold 1 234 567 of 12-34 parts."]
    rows = surrogates.replace_entities(documents(spark, texts), "key").orderBy("doc_id").collect()
    first, second, numbers, plain = (r.text for r in rows)
    _, oren, tavish, *_ = first.replace(".", "").split()
    assert first == f"Dr. {oren} {tavish} called. Later {oren} {tavish} left; {tavish}'s car and {oren} stayed. Tavishville too."
    assert (oren, tavish) != ("Oren", "Tavish") and "Lumira" not in second and "Kelvo" not in second and second.endswith("to Oren.")
    assert not any(n in numbers for n in ("23 45 67", "1234567", "345 678", "123-45", "12345678Z"))
    assert [c.isdigit() for c in numbers] == [c.isdigit() for c in texts[2]] and plain == texts[3]


def test_surrogates_are_distinct(spark):
    entities = spark.range(3000).select(F.lit("phone").alias("kind"), F.format_string("%03d-%04d", F.lit(555), "id").alias("value"))
    table = surrogates.surrogate_table(entities, "key")
    assert table.select("surrogate").distinct().count() == 3000
    assert table.join(entities.select(F.col("value").alias("surrogate")), "surrogate").count() == 0


def test_token_counts_match_the_tokenizer(spark):
    rng = random.Random(4)
    vocabulary = {"".join(rng.choices("abc▁", k=rng.randint(1, 4))): -float(rng.randint(1, 6)) for _ in range(60)}
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.items()], 0, False))
    count = token_counts.piece_counter(vocabulary)
    for word in {"".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(500)}:
        tokens = exact.encode(word)
        if 0 not in tokens.ids:
            assert count(word) == len(tokens.ids)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = token_counts.count_tokens(documents(spark, ODD_TEXTS), path).orderBy("doc_id").collect()
    word = token_counts.piece_counter(token_counts.read_vocabulary(path))("▁word")
    # Blank texts and the space at the end have tokens of their own.
    assert [r.n_tokens for r in rows[:3]] == [0, 0, 1] and rows[-1].n_tokens == 30_000 * word + 1


def test_token_counts_include_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = token_counts.read_vocabulary(path)
    assert not any("\n" in piece or "\t" in piece or "▁" in piece.lstrip("▁") for piece in vocabulary)
    texts = ["a\nb", "a\n\n\nb", "a b", "a\tb", " a", "if x:\n        return  1\n\n\tdone \r\n"]
    rows = token_counts.count_tokens(documents(spark, texts), path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows[:5]] == [3, 5, 2, 3, 2]
    assert rows[5].n_tokens == token_counts.piece_counter(vocabulary)("▁" + texts[5].replace(" ", "▁"))


def test_packing_holds_every_token_once(spark, copies):
    copies = [*copies, "a\x1cb \x1d c\x1e\x1fd.", "One<|endoftext|>two <|startoftext|> <|End|>"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(documents(spark, copies), path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(copies):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.length.sum() == len(ids) and list(own.start) == [0, *own.length.cumsum()[:-1]]
        for piece in own.itertuples():
            assert zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes()) == piece.ids_crc32
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert pieces.sequence_id.nunique() <= 1.05 * pieces.length.sum() / 2048 + 1


def test_patterns_hold_the_demand():
    rng = random.Random(6)
    demand = {size: rng.randint(1, 400) for size in rng.sample(range(1, 257), 90)}
    patterns = packing.fill_patterns(demand, 256)
    held = Counter()
    for pattern, copies in patterns:
        assert sum(size * n for size, n in pattern.items()) <= 256
        held.update({size: n * copies for size, n in pattern.items()})
    assert held == demand
    one_by_one = packing._best_fit([s for s in sorted(demand, reverse=True) for _ in range(demand[s])], 256)
    assert sum(c for _, c in patterns) <= len(one_by_one)


def test_toxicity_recognises_unseen_spellings(spark):
    rng = random.Random(7)
    insults = ["stupidface", "stupidly", "uglystupid"]  # made-up insults
    rows = [(i, " ".join([prose(rng, 30), *(rng.choices(insults, k=3) if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = [f"{prose(rng, 25)} sstupidface {prose(rng, 3)} stupidlyy uglystupidd", prose(rng, 30), *ODD_TEXTS]
    scored = toxicity.score(documents(spark, texts), model).orderBy("doc_id").collect()
    assert (scored[0].predicted, scored[1].predicted) == (1, 0) and all(0 <= r.score <= 1 for r in scored)


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p></p>", ""),
    ("<nav><a>Home</a></nav><article><h1>Title</h1><p>One <b>two</b><br>three&amp;four<p>Last</article><footer>(c)</footer>", "Title\n\nOne two three&four\n\nLast"),
    ("<div class='menu'><p>Menu</p></div><p>First text &lt;here&gt;</p><div class=ad>Buy</div><p>Second   text</p><div id='comments'><p>Nice!</p></div>",
     "First text <here>\n\nSecond text"),
    ("<div class='content-sidebar-wrap no-sidebar'><main><p>Text</p></main></div>", "Text"),
    ("<div class='sidebar'><main><p>Text</p><section id='discussion'><h2 id='related-work'>Work</h2></section></main></div>", "Text\n\nWork"),
    ("<div class=widget><article><p>Text</article></div>", "Text"),
    ("<article><p>Text</article><div id=comments><article><p>Nice!</article></div>", "Text"),
    ("<article><p class=ad>Buy<p>Text<ul><li class=ad>Buy<li>Item</ul></article>", "Text\n\nItem"),
    ("<article><p>Before</p><aside>" + "<p>Related</p>" * 10 + "</aside><p>The longer part after</p></article>", "Before\n\nThe longer part after"),
    ("<script>var a='<p>no</p>'</script><main><p>Cut off &am", "Cut off &am"),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


def test_likelihoods_count_exactly_and_beat_the_baseline(spark, small):
    table = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text")
    training, held_out = table.where("doc_id % 7 <> 2"), table.where("doc_id % 7 = 2")
    words = suffix_tree.word_counts(training).cache()
    rows = suffix_tree.score(held_out, words, suffix_tree.grow(training, words), frequent_words=5000).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(t for r in training.collect() for t in tokens(r.text))
    size = sum(counts.values())
    texts = {r.doc_id: r.text for r in held_out.collect()}
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), size)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (size + len(counts) + 1)) for t in own))
    assert np.mean([r.score > r.base_score for r in rows]) > 0.95


def test_likelihoods_follow_contexts_of_any_length(spark):
    rng = random.Random(8)
    # The last word depends on all three before it, and each of them narrows it down.
    phrases = [" ".join([f"{SYLLABLES[i]}{word}" for i, word in enumerate(choice)] + ["end" + "".join(choice)]) for choice in product("abc", repeat=3)]
    lines = rng.sample(phrases * 30, 30 * len(phrases))
    training = [" ".join(lines[i:i + 6]) for i in range(0, len(lines), 6)]
    scored = [phrases[0], phrases[0][:-3] + "baa", "kaa unheard loa", *training[:5], *ODD_TEXTS[:-1]]

    tokens = lambda text: ["<start>", *(text or "").encode().lower().split(), "<end>"]
    followers = {}
    for text in map(tokens, training):
        for i in range(1, len(text)):
            for k in range(min(i, 6) + 1):
                followers.setdefault(tuple(text[i - k:i]), Counter())[text[i]] += 1
    root, size = followers[()], sum(followers[()].values())
    unseen = 0.75 * len(root) / size

    @cache
    def chance(context, word):
        if not context:
            return root[word] / size * (1 - unseen) if word in root else unseen
        n = followers[context]
        return (max(n[word] - 1, 0) + len(n) * chance(context[1:], word)) / sum(n.values())

    @cache
    def is_state(context):
        return not context or (context in followers and is_state(context[1:]) and sum(
            n * math.log(chance(context, w) / chance(context[1:], w)) for w, n in followers[context].items()) >= 20)

    def expected(text):
        text = tokens(text)
        states = [next(tuple(text[k:i]) for k in range(i + 1) if is_state(tuple(text[k:i]))) for i in range(1, len(text))]
        return sum(math.log10(chance(s, w)) for s, w in zip(states, text[1:])), max(map(len, states))

    table = documents(spark, training)
    words = suffix_tree.word_counts(table).cache()
    tree = suffix_tree.grow(table, words)
    assert expected(scored[0])[1] == 3
    for frequent in (20,):
        rows = suffix_tree.score(documents(spark, scored), words, tree, frequent).orderBy("doc_id").collect()
        assert [r.score for r in rows] == pytest.approx([expected(t)[0] for t in scored])
    assert rows[0].score > rows[1].score + 1


def test_only_repeated_sequences_become_rows(spark):
    table = documents(spark, ["a b c", "a b d", "e f"])
    words = suffix_tree.word_counts(table).where("count > 1")
    rows = suffix_tree._followers(table, 1, 2, None, words, None, parts=3).collect()
    start, a, b = (np.array([suffix_tree._hash(word)]) for word in (suffix_tree.START, b"a", b"b"))
    first, second = suffix_tree._joined(start, a), suffix_tree._joined(a, b)
    totals = [(start, 0, 0, 3), (a, 0, 0, 2), (b, 0, 0, 2), (first, 0, 0, 2), (second, 0, 0, 2)]
    repeated = [(start, first, a, 2), (a, second, b, 2), (first, suffix_tree._joined(first, second), second, 2)]
    assert sorted(map(tuple, rows)) == sorted(tuple(int(np.ravel(value)[0]) for value in row) for row in totals + repeated)
