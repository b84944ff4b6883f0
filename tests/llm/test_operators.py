"""The text operators against plain versions, on small made-up and sample texts."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from marketlake.llm import queries
from marketlake.llm.byte_pairs import SPLIT, Vocabulary, decode_ids, encode_texts
from marketlake.llm.exact_duplicates import exact_duplicates
from marketlake.llm.language_model import score_texts
from marketlake.llm.main_text import main_text
from marketlake.llm.mixing import mix_sources
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.quality_classifier import isotonic, score_quality
from marketlake.llm.quality_rules import judge_quality
from marketlake.llm.repeated_passages import remove_repeated
from marketlake.llm.tool_calls import link_tool_calls

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, odd white space, NULLs and a long text."""
    draw = random.Random(4)
    some = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(draw.choice(some) for _ in range(n))
    base, passage = prose(300), prose(60)
    texts = [None, "", " \t\n", "one", "One", "a b c d", "A b\x0bc d", "é \x1c 界 ü", base, base, base.upper()]
    for i in range(40):
        changed = base.split()
        for at in draw.sample(range(300), i % 7):
            changed[at] = f"new{i}"
        texts.append(" ".join(changed))
    texts += [f"{prose(30)} {passage}\n{prose(40)}" for _ in range(5)] + [prose(9000), "x\nx\n\nx", "the of " * 60]
    return [(i if i % 50 != 49 else None, t, "en", [None, "b", "a"][i % 3], True) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_a_search_of_all_pairs(docs, rows):
    sets = {}
    for key, text, *_ in rows:
        found = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[key] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    group = {key: key for key in sets if key is not None}
    for _ in range(5):
        for a in group:
            for b in group:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates(docs, threshold=85).collect()}
    assert {k: r.component_id for k, r in got.items() if k is not None} == group
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}


def test_exact_duplicates_keep_the_largest_key(docs, rows):
    groups = {}
    for key, text, *_ in rows:
        groups.setdefault(text or "", []).append(key)
    for r in exact_duplicates(docs).collect():
        keys = groups[r.text or ""]
        assert r.group_size == len(keys) and r.keep_id == max((k for k in keys if k is not None), default=None)
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()


def test_repeated_passages_equal_a_plain_pass(docs, rows):
    first, want = {}, {}
    for key, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        found = words_of(text)
        keep = [True] * len(found)
        for i in range(len(found) - 49):
            if first.setdefault(tuple(found[i:i + 50]), key) < key:
                keep[i:i + 50] = [False] * 50
        left = " ".join(w for w, k in zip(found, keep) if k)
        want[key] = (len(found), keep.count(False), hashlib.sha256(left.encode()).hexdigest())
    got = {r[0]: tuple(r[1:]) for r in remove_repeated(docs).collect() if r[0] is not None}
    assert got == want and any(n for _, n, _ in want.values())


def test_quality_counts_equal_plain_counts(docs):
    for r in judge_quality(docs).collect():
        found, text = words_of(r.text), r.text or ""
        runs = Counter(zip(found, found[1:], found[2:]))
        covered = {i + k for i, run in enumerate(zip(found, found[1:], found[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(found) < 50 or 2 * len(covered) > len(found)) and not (r.base_failed and r.kept)


def test_token_ids_equal_the_library_and_decode_exactly(docs):
    path = queries.ranks_file()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    coder = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in decode_ids(encode_texts(docs, path), path).collect():
        assert r.ids == coder.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_long_pieces_are_encoded_as_the_library_does():
    path = queries.ranks_file()
    with open(path, "rb") as file:
        lines = file.read()
    vocabulary = Vocabulary(lines)
    coder = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    draw = random.Random(2)
    pieces = ["a" * 40_000, "".join(draw.choice("etaoinsh") for _ in range(40_000)), "界" * 700 + "é" * 300, "ab" * 257]
    got = vocabulary.encode([p.encode() for p in pieces])
    assert [list(ids) for ids in got] == [coder.encode_ordinary(p) for p in pieces]


def test_ids_and_their_bytes_come_from_one_step(docs):
    path = queries.ranks_file()
    both = encode_texts(docs, path, decoded="kept").select("ids", "kept", "text").collect()
    assert all(bytes(r.kept) == (r.text or "").encode() for r in both)
    assert sorted(r.ids for r in both) == sorted(r.ids for r in encode_texts(docs, path).collect())


def test_mix_meets_its_targets(docs):
    got = mix_sources(docs).collect()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].source_size == sum(r["size"] for r in own) and own[0].target <= 2 * own[0].source_size
    assert all(r.taken <= 2 * r["size"] for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))


def test_language_model_base_score_equals_plain_counts(docs, rows):
    learn = F.col("doc_id") % 5 != 0
    token = lambda text: words_of("".join(c.lower() if c.isascii() else c for c in text or "")) + [None]
    counts = Counter(t for key, text, *_ in rows if key is not None and key % 5 for t in token(text))
    total, size = sum(counts.values()), len(counts)
    want = {key: sum(math.log10((counts[t] + .1) / (total + .1 * (size + 1))) for t in token(text)) for key, text, *_ in rows}
    for r in score_texts(docs, learn).collect():
        assert r.base_score == pytest.approx(want[r.doc_id]) and r.train_tokens == total and r.score < 0


def test_language_model_learns_the_states_of_rare_words(spark):
    # Two made-up languages whose rare words occur once each, and texts with more such words than are held.
    draw = random.Random(3)
    text = lambda side: " ".join(
        f"{side}{draw.randrange(15)}" for i in range(40))
    rows = [(i, f"{text(s)} {s}rare{i // 2} {text(s)}") for i in range(200) for s in "ab"[i % 2]]
    rows += [(200 + i, " ".join(f"x{i}-{k}" for k in range(1000))) for i in range(300)]
    left = "a1 a2 a3 a4 a5 a6 a7 a8 "
    rows += [(1000 + i, f"{left}arare{i} {left}") for i in range(100)] + [(2000 + i, f"{left}brare{i} {left}") for i in range(100)]
    got = {r.doc_id: r.score for r in score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000).collect()}
    mean = lambda first: sum(got[first + i] for i in range(100)) / 100
    assert mean(1000) > mean(2000) + 0.5


def test_isotonic_pools_falling_neighbours():
    assert isotonic([0.1, 0.5, 0.3, 0.9], [1, 1, 3, 1]) == pytest.approx([0.1, 0.35, 0.35, 0.9])


def test_quality_scores_tell_held_out_labels(spark, sf001):
    scores = queries.quality_scores(spark, sf001).where("held_out")
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    right = scores.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>var p = "</p><p>no";</script></head><body><header>Site</header>
      <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice"><p>We use cookies</div>
      <article><h1>Caf&eacute; &amp; bar</h1><p>First <b>line<br>here</b>.<p>Short.<aside>See also</aside><p>Last one.</article>
      <section id="comments"><p>I liked the article and the way that it was written, so thank you for all of it.</section>
      <footer>&copy; us</footer>"""
    assert main_text(page) == "Café & bar\n\nFirst line here .\n\nShort.\n\nLast one.".replace("here .", "here.")
    assert main_text("") == "" and main_text("<p") == ""


@pytest.mark.parametrize("wrapper", ['form id="aspnetForm"', 'div class="content with-sidebar"', 'div class="post comments-open"'])
@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_stays_when_what_holds_it_looks_like_an_aside(wrapper, element):
    told = "It was the first day of the fair, and all of the town had come to see what was on show in the old hall."
    reply = "I was there with my family and it was as good as they say, so we are going to be back in the summer."
    page = f"""<body><nav><a href="/">Home</a></nav><{wrapper}><{element}><p>{told}<p>{told}</{element}>
      <div class="sidebar"><p>{reply}</div></{wrapper.split()[0]}><footer>{told}</footer>"""
    assert main_text(page) == f"{told}\n\n{told}"
    replies = f'<body><{element}><p>{told}</{element}><div id="comments"><p>{reply}<p>{reply}</div><form><p>{reply}</form>'
    assert main_text(replies) == told
    assert main_text(f'<body><div class="ad"><p>{reply}</div><article><p>Short.</article>') == "Short."


def test_tool_calls_are_ordered_checked_and_written(spark):
    # Calls made up for this test.
    calls = spark.createDataFrame([
        (1, "b", 2, "add", '{"y": 1, "x": 2}', ["a"]), (1, "a", 5, "add", '{"x": 1}', []),
        (1, "c", 1, "add", '{"x": "1"}', ["d"]), (1, "d", 1, "add", '{"x": 1}', ["c"]), (2, "a", 0, "sub", "{", None),
    ], "chat int, call string, turn int, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, "a", "3"), (1, "b", "é"), (1, "d", "4")], "chat int, call string, content string")
    schema = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    got = {(r.chat, r.call): r for r in link_tool_calls(calls, results, schema).collect()}
    assert {k: (r.level, r.state) for k, r in got.items()} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "ok"), (1, "c"): (None, "arguments.x is no integer"),
        (1, "d"): (None, "circle of uses"), (2, "a"): (0, "unknown tool")}
    assert got[1, "b"].message == '{"arguments":{"x":2,"y":1},"id":"b","name":"add","result":"é"}'


def test_no_tool_call_or_result_is_lost(spark):
    # Calls and results made up for this test.
    calls = spark.createDataFrame([
        (1, "a", 3, "add", "{}", None), (1, "a", 1, "add", "{}", None), (1, "b", 4, "add", "{}", None),
        (1, None, 5, "add", "{}", None), (None, "a", 6, "add", "{}", None),
    ], "chat int, call string, turn int, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([
        (1, "a", 2, "x"), (1, "a", 7, "y"), (1, "a", 7, "y"), (1, "z", 0, "hello"), (1, None, 8, None), (None, "a", 9, "w"),
    ], "chat int, call string, turn int, content string")
    got = link_tool_calls(calls, results, {"add": {}}).collect()
    assert sorted(((r.state, r.turn, r.result_turn, json.loads(r.message)["result"]) for r in got), key=str) == sorted([
        ("ok", 1, 2, "x"), ("ok", 1, 7, "y"), ("ok", 1, 7, "y"), ("no result", 4, None, None),
        ("repeated identifier", 3, None, None), ("no identifier", 5, None, None), ("no identifier", 6, None, None),
        ("no call", None, 0, "hello"), ("no call", None, 8, None), ("no call", None, 9, "w")], key=str)


def test_empty_tables_give_empty_results(nothing):
    path = queries.ranks_file()
    for result in (near_duplicates(nothing), exact_duplicates(nothing), remove_repeated(nothing), judge_quality(nothing),
                   decode_ids(encode_texts(nothing, path), path), mix_sources(nothing),
                   score_texts(nothing, F.lit(True))):
        assert result.count() == 0
    labels = nothing.select("doc_id", F.lit(1).alias("quality"))
    assert score_quality(nothing, labels, F.lit(True)).count() == 0


def test_scores_without_labels_are_even(docs):
    scored = score_quality(docs, docs.limit(0).select("doc_id", F.lit(1).alias("quality")), F.lit(True)).collect()
    assert len(scored) == docs.count() and {r.score for r in scored} == {0.5}


def test_odd_arguments_stop_no_job(spark):
    # Arguments made up for this test: half a character, very deep nesting, a type list.
    texts = ['{"x": "\\ud83d"}', '{"x": ' + "[" * 100_000 + "]" * 100_000 + "}", '{"x": null}', '{"x": 1.5}', "[1]", None]
    calls = spark.createDataFrame([(1, str(i), i, "add", t, None) for i, t in enumerate(texts)],
                                  "chat int, call string, turn int, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, str(i), "r") for i in range(len(texts))], "chat int, call string, content string")
    schema = {"add": {"type": "object", "properties": {"x": {"type": ["integer", "null", "array", "string"]}}}}
    got = {r.call: r.state for r in link_tool_calls(calls, results, schema).collect()}
    assert got == {"0": "arguments are no JSON", "1": "arguments are nested too deeply", "2": "ok",
                   "3": "arguments.x is no integer or null or array or string", "4": "arguments is no object",
                   "5": "arguments are no JSON"}


def test_prose_of_other_languages_stays(spark):
    russian = ("В старом городе на берегу реки жил человек, который каждый день ходил на рынок и покупал хлеб. Он не "
               "любил шум, но знал, что без людей в доме будет скучно. Иногда к нему приходили соседи, и они говорили о "
               "погоде, о детях и о том, как быстро меняется жизнь. Вечером он читал книги у окна и смотрел на огни.")
    italian = ("Nel vecchio porto della città i pescatori si svegliano prima del sole e preparano le reti per la "
               "giornata. Il mercato apre alle sette e la gente arriva da tutti i quartieri per comprare il pesce "
               "fresco. Una signora anziana racconta che da bambina veniva qui con il padre, e che allora le barche "
               "erano molto più piccole di oggi.")
    judged = judge_quality(spark.createDataFrame([(russian,), (italian,), (" ".join(f"x{i}q" for i in range(80)),)], "text string"))
    assert [r.kept for r in judged.collect()] == [True, True, False]


def test_linked_paragraphs_of_an_article_stay():
    linked = "As the report said in full, <a href='/r'>the river rose by a metre in the night and the old bridge was closed to all of the traffic</a>."
    page = f"<body><div><a href='/'>Home</a> <a href='/b'>All of the news that is in the paper for the day</a></div><article><p>{linked}</p><ul><li><a href='/c'>More on this</a></li></ul></article></body>"
    assert main_text(page) == re.sub("<[^>]+>", "", linked)
