"""Each text job against a plain version of the same rule, on small made-up rows that include odd ones."""

from __future__ import annotations

import itertools
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import regex
import tokenizers

from replaylab.llm import (
    bpe_tree, components, decontaminate, languages, licenses, near_vectors, page_text, pieces, set_join, token_counts, token_files, url_rules)
from replaylab.llm.block_pairs import compare_chunks, plan_chunks
from replaylab.sources.sinks import new_run_dir

WORDS = "the a river of stone and it's don't 12 über naïve 漢字 (so) end. we'll\tnow \n\n then   three".split(" ")
DOCS = "doc_id bigint, text string, ids string, score string"


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(n)]
    return [*texts, texts[0], texts[0], None, "", " ", "\n", "'", "...", "word", "x" * 30_000, " ".join(WORDS * 2_000)]


@pytest.fixture
def docs(spark):
    # The last two columns have names that some jobs give to their results.
    return spark.createDataFrame([(i, text, "own", None) for i, text in enumerate(made_up_texts(40))], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_are_those_of_the_pattern():
    for text in filter(None, made_up_texts(300)):
        chars = pieces.code_points(text)
        starts = pieces.piece_starts(chars, np.array([0]))
        found = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
        assert found == regex.findall(pieces.SPLIT_PATTERN, text)


def test_tree_encoding_equals_encoding_at_once(spark, docs):
    codec = bpe_tree.TreeCodec(tokenizer("byte_bpe_50k.tiktoken"), leaf_chars=5)
    for text in filter(None, made_up_texts(200)):
        assert codec.encode(text) == codec.encode_part(text)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in bpe_tree.code_texts(docs, tokenizer("byte_bpe_50k.tiktoken")).collect():
        assert bytes(row.decoded).decode() == texts[row.doc_id]
        assert row.ids == codec.encode_part(texts[row.doc_id])


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_token_table_round_trip(spark, docs, kind):
    from tokenizers import Tokenizer

    path, whole = new_run_dir(spark, "test-tokens"), Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    token_files.write_tokens(docs, path, tokenizer("byte_bpe_50k.json"), end_id=2, kind=kind)
    got = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    start = 0
    for row in docs.orderBy("doc_id").collect():
        ids = [*whole.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(got[row.doc_id].ids, "<u4").tolist() == ids
        assert (got[row.doc_id].start, got[row.doc_id].n_tokens) == (start, len(ids))
        start += len(ids)


def test_unigram_counts_equal_trying_every_split():
    scores = {bytes([i]): -9.0 for i in range(97, 101)} | {b"ab": -10.0, b"abc": -18.0, b"cd": -17.5, b"bcd": -12.0}

    def best(word: bytes) -> tuple[float, int]:
        return max(((scores[word[:i]] + (rest := best(word[i:]))[0], rest[1] - 1) for i in range(1, len(word) + 1)
                    if word[:i] in scores), default=(0.0, 0))

    rng = random.Random(2)
    words = [bytes(rng.choices(b"abcd", k=rng.randint(1, 9))) for _ in range(200)]
    assert token_counts.unigram_counts(words, scores) == [-best(w)[1] for w in words]


def test_leaks_are_found_word_for_word(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("AB!b c d. é".split(), k=rng.randint(0, 30))) for _ in range(60)] + [None, "", "..."]
    items = [(i % 9, " ".join(rng.choices("a b C, d é".split(), k=rng.randint(1, 8)))) for i in range(12)] + [(None, "d d d d"), (99, None), (98, "")]
    split = lambda text: re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    test_items = spark.createDataFrame(items, "item_id bigint, text string")
    for block_words in (1_000, 20):
        for row in decontaminate.find_leaks(frame, test_items, window=4, block_words=block_words).collect():
            own, hit, found = split(row.text), set(), set()
            for item, text in items:
                words = split(text)
                for at in range(max(1, len(words) - 3)) if words else ():
                    window = words[at:at + 4]
                    for place in range(len(own) - len(window) + 1):
                        if own[place:place + len(window)] == window:
                            hit |= set(range(place, place + len(window)))
                            found.add(item)
            assert {i for a, b in row.hit_spans for i in range(a, b)} == hit
            assert row["items"] == sorted(found - {None}) and row.n_words == len(own)


def test_leaked_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    frame = spark.createDataFrame([(1, f"Before it all. {item.upper()} and after it more words stay here"), (2, item), (3, None), (4, "clean")],
                                  "doc_id bigint, text string")
    kept = decontaminate.remove_leaks(frame, spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: "Before it all. \n and after it more words stay here", 3: None, 4: "clean"}


def test_similar_texts_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    base = [[str(rng.randrange(500)) for _ in range(rng.choice([4, 20, 80]))] for _ in range(8)]
    texts = []
    for _ in range(70):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = str(rng.randrange(500))
        texts.append(" ".join(words))
    texts += [texts[0], None, "", "a", "A", "a b"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = min(low[i], low[j])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    groups = set_join.similar_texts(frame, words_each=3, percent=80)
    assert sorted(map(tuple, groups.collect())) == [(i, len(sets[i]), low[i]) for i in range(len(texts))]
    assert sorted(r.doc_id for r in set_join.keep_lowest(frame, groups).collect()) == sorted(set(low))


def test_near_vectors_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 200)] + rng.normal(size=(200, 16)) * rng.choice([0.05, 0.25], (200, 1))).astype(np.float32)
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] * 16), (904, [float("nan")] * 16), (0, vectors[0].tolist())]
    frame = spark.createDataFrame([*((i, x.tolist()) for i, x in enumerate(vectors)), *odd], "vec_id bigint, embedding array<float>")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = near_vectors.link_vectors(frame).collect()
    assert len(rows) == 206
    for row in rows:
        assert row.n_links == (links[row.vec_id] if row.vec_id < 900 else 0)
        assert row.kept == (row.component_id == row.vec_id) and row.component_id <= row.vec_id


@pytest.mark.parametrize("dims", [64, 256])
def test_vectors_at_the_limit_share_a_bucket(dims):
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, 2_000, dims))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.9 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    keys, others = near_vectors.bucket_keys(a), near_vectors.bucket_keys(b)
    assert all(np.intersect1d(x, y).size for x, y in zip(keys, others))


def test_exact_copies_of_vectors_link_with_each_other(spark):
    # Copies of one vector, one near them, and a pair of copies that is like no other.
    made = [*((i, [1.0, 0.0, 0.0]) for i in range(5, 10)), (3, [1.0, 0.1, 0.0]), (2, [0.0, 0.0, 2.0]), (1, [0.0, 0.0, 2.0]), (0, [0.0, 1.0, 0.0])]
    found = near_vectors.link_vectors(spark.createDataFrame(made, "vec_id bigint, embedding array<double>")).collect()
    assert {x.vec_id: (x.n_links, x.component_id, x.kept) for x in found} == {
        **{i: (5, 3, False) for i in range(5, 10)}, 3: (5, 3, True), 2: (1, 1, False), 1: (1, 1, True), 0: (0, 0, True)}


def test_groups_are_cut_by_members_and_size(spark):
    members = spark.createDataFrame([(1, 9), *[(2, 1)] * 5, *[(3, 5)] * 2, (None, 1), (None, 1)], "grp bigint, size bigint")
    assert {(x.grp, x.chunks) for x in plan_chunks(members, 2).collect()} == {(1, 1), (2, 3), (3, 1)}
    assert {(x.grp, x.chunks) for x in plan_chunks(members, 2, max_size=3, least=2).collect()} == {(2, 3), (3, 4)}


def test_small_groups_are_compared_together(spark):
    # Groups of two, and one that is cut into chunks.
    rows = [(i // 2, i, 1, b"") for i in range(400)] + [(1_000, i, 3, b"") for i in range(1_000, 1_060)]
    members = spark.createDataFrame(rows, "grp bigint, id bigint, chunks int, data binary").coalesce(1)

    def meet(left, right):
        pairs = [(a, b) for i, (a, _, own) in enumerate(left) for b, _, other in (left[i + 1:] if right is None else right) if own == other]
        return pa.RecordBatch.from_arrays([pa.array([[sorted(x) for x in pairs]], pa.list_(pa.list_(pa.int64())))], ["pairs"])

    calls = [row.pairs for row in compare_chunks(members, meet, "pairs array<array<bigint>>", together=20).collect()]
    assert len(calls) < 100
    assert sorted(map(tuple, (x for pairs in calls for x in pairs))) == [
        *((i, i + 1) for i in range(0, 400, 2)), *itertools.combinations(range(1_000, 1_060), 2)]


def test_dense_links_are_joined_by_few(monkeypatch):
    rng = np.random.default_rng(3)
    joins, join = [], components.Forest.join
    monkeypatch.setattr(components.Forest, "join", lambda *args: joins.append(args) or join(*args))
    for share, most in ((1.0, 200), (0.02, 10_000)):
        linked, forest, plain = rng.random((100, 100)) < share, components.Forest(), components.Forest()
        joins.clear()
        near_vectors._join_linked(forest, np.arange(100), np.arange(1_000, 1_100), linked)
        assert len(joins) <= most
        for i, j in zip(*map(np.ndarray.tolist, np.nonzero(linked))):
            plain.join(i, 1_000 + j)
        assert sorted(forest.edges()) == sorted(plain.edges())


def test_vectors_of_different_lengths_do_not_link(spark):
    made = [(i, [1.0, 0.01 * (i % 4)] + [0.0] * (i // 4)) for i in range(12)]
    found = near_vectors.link_vectors(spark.createDataFrame(made, "vec_id bigint, embedding array<double>")).collect()
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == {i: (3, i // 4 * 4) for i in range(12)}


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ich"], "cc": ["eau", "ous", "ais"]}
    rows = [(i, "".join(rng.choices([*syllables[lang], " "], k=80)), lang) for i, lang in enumerate(list(syllables) * 40)]
    frame = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, "", None)], "doc_id bigint, text string, lang string")
    model = languages.learn_languages(frame.where("doc_id < 60 or doc_id >= 900"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict_languages(frame.drop("lang"), model).collect()}
    assert sum(found[i][0] == lang for i, _, lang in rows) >= 0.98 * len(rows)
    assert all(found[i] == ("und", 0.0) for i in (900, 901, 902))
    assert {r.lang_pred for r in languages.predict_languages(frame, None).collect()} == {"und"}


def test_licenses(spark):
    rows = {"Under the MIT  License, and the Apache-License": (8, 2, 2, 6, "apache,mit"), "permit license": (2, 0, None, None, ""), None: (0, 0, None, None, ""),
            "GNU General\nPublic License": (4, 1, 0, 0, "gpl"), "CC BY": (2, 1, 0, 0, "cc-by")}
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = {r.doc_id: tuple(r)[1:6] for r in licenses.license_summary(frame).collect()}
    assert found == dict(enumerate(rows.values()))
    lesser = spark.createDataFrame([(1, "Released under the GNU Lesser General Public License")], "doc_id bigint, text string")
    assert licenses.license_summary(lesser).first().labels == "lgpl"


def test_every_license_rule_is_tried(spark):
    texts = {"Released under CC0": "cc0", "Published under Apache 2.0": "apache", "GNU Lesser\nGeneral Public License": "lgpl",
             "All rights\nreserved": "all-rights-reserved", "The Expat License": "mit", "BSD Zero Clause License": "0bsd",
             "Creative  Commons Zero License": "cc0", "in the public\ndomain": "public-domain", "CC\tBY-SA 4.0": "cc-by,cc-by-sa",
             "Rights of way under the bridge": ""}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.labels for r in licenses.license_summary(frame).collect()} == dict(enumerate(texts.values()))


def test_url_rules(spark):
    rules = [url_rules.Rule("allow", "org/"), url_rules.Rule("block", "site.org/a/1")]
    urls = {"http://X.Site.ORG/a/12?q": ("x.site.org", "/a/12", "site.org/a/1", "block"), "https://org/": ("org", "/", "org/", "allow"),
            "http://notorg": ("notorg", "", None, "allow"), "http://big-casino.com/": ("big-casino.com", "/", None, "block"), None: ("", "", None, "allow"),
            "site.org/a/1": ("", "", None, "allow")}
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(frame, rules).collect()} == dict(enumerate(urls.values()))


def test_page_texts(spark):
    plain = "<div>Welcome to the site</div><div>{}</div><div>Call us</div>"
    pages = [(1, "http://a.com/x/1", plain.format("First &amp; only")), (2, "http://a.com/x/2", plain.format("Second")), (3, None, None), (4, "http://b.com/", ""),
             (5, "http://a.com/y", "<nav>Menu</nav><div class='ad'>Buy</div><article><h1>T</h1><p>Call us<p>x <b>y</b></article><footer>f</footer>")]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "First & only", 2: "Second", 3: "", 4: "", 5: "T\nCall us\nx y"}


def test_copies_of_a_page_keep_their_article(spark):
    plain = "<div>Welcome to the site</div><div>{}</div><div>{}</div><div>Call us</div>"
    story, seen = "The river rose for three days and then fell again." + " Nobody had seen it so high." * 4, "Seen {} times"
    pages = [(1, "http://a.com/x/1", plain.format(story, "End")), (2, "https://a.com/x/1", plain.format(story, "End")),
             (3, "http://a.com/x/1?from=mail", plain.format(story, seen.format(7))), (4, "http://a.com/x/2", plain.format("Stones for sale", "Ask")),
             (5, "http://b.com/1", plain.format(story, "End")), (6, "http://b.com/1?print", plain.format(story, "End"))]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    whole = "\n".join(["Welcome to the site", story, "End", "Call us"])
    assert {r.page_id: r.text for r in found.collect()} == {
        1: f"{story}\nEnd", 2: f"{story}\nEnd", 3: f"{story}\nSeen 7 times",
        4: "Stones for sale\nAsk", 5: whole, 6: whole}


def test_pages_meet_across_tasks(spark):
    plain = "<div>Welcome to the site</div><div>{}</div><div>Call us</div>"
    # Pages 3 to 5 are copies. With a task for almost every page, all neighbours are in other tasks.
    words = ["First of all", "Second to none", *["Third time lucky"] * 3, "Fourth and last"]
    pages = [(i, f"http://a.com/{i}", plain.format(x)) for i, x in enumerate(words)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = page_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {r.page_id: r.text for r in found} == dict(enumerate(words))


def test_names_of_articles_do_not_drop_them():
    for names in ("post category-notices", "post comments-open", "post tag-social-media"):
        assert page_text.page_lines(f"<div>Menu</div><article class='{names}'><p>Story</p></article>") == [("Story", page_text.KEPT)]
    # Comments are articles of their own on many sites.
    comments = "<div id='comments'><article class='comment-body'>Nice</article></div><article class='comment even'>Thanks</article>"
    assert page_text.page_lines(f"<main><p>Story</p></main>{comments}") == [("Story", page_text.KEPT)]


def test_articles_keep_what_they_say_about_furniture():
    inside = ("<h2 id='related-work'>Related</h2><section id='social-impact'>Impact</section><p class='search-results'>Found</p>"
              "<div class='comments-open'>Open</div><p>x <math><mi>y</mi></math></p><ul class='related'><li>Gone</ul><nav>Gone</nav>"
              "<aside>Gone</aside><div class='big ad'>Gone</div><form>Gone</form>")
    found = page_text.page_lines(f"<div class='site-menu'>Gone</div><article>{inside}</article>")
    assert [text for text, _ in found] == ["Related", "Impact", "Found", "Open", "x y"]


@pytest.mark.parametrize("source", ["<div " * 200_000, "<title>" * 140_000, "<!-- " * 200_000 + ">", "a<b" * 300_000 + ">"])
def test_broken_pages_end_soon(source):
    start = time.perf_counter()
    page_text.page_lines(source)
    assert time.perf_counter() - start < 5


def test_shared_lines_are_a_longest_common_subsequence(monkeypatch):
    rng = random.Random(8)
    for cells in (1_000_000, 8):
        monkeypatch.setattr(page_text, "TABLE_CELLS", cells)
        for _ in range(200):
            a, b = ([rng.randrange(6) for _ in range(rng.randrange(15))] for _ in range(2))
            longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
            for i, x in enumerate(a):
                for j, y in enumerate(b):
                    longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
            found, rest = page_text.shared_lines(a, b), iter(b)
            assert len(found) == longest[-1][-1] and all(a[i] in rest for i in found)


def test_long_regular_words_have_their_own_ids(spark):
    # A word of a and b whose polynomial hash modulo 2^64 is that of its mirror image.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    path = new_run_dir(spark, "test-tokens")
    frame = spark.createDataFrame([(1, word), (2, other)], "doc_id bigint, text string")
    token_files.write_tokens(frame, path, tokenizer("byte_bpe_50k.json"), end_id=2)
    whole = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    ids = {r.doc_id: np.frombuffer(r.ids, np.uint32).tolist() for r in token_files.read_tokens(spark, path).collect()}
    assert ids == {i: [*whole.encode(text, add_special_tokens=False).ids, 2] for i, text in ((1, word), (2, other))}
