"""The text operators against brute force, exact round trips and held-out
accuracy, on small made-up rows with nulls, empty and repeated texts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from clickwise.llm import (
    decontamination,
    html_extraction,
    jobs,
    language_id,
    line_dedup,
    lm_scoring,
    mixing,
    quality_rules,
    simhash,
    token_codes,
    toxicity,
)

DOCS = "doc_id bigint, text string, lang string, source string, score double, component_id string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents; two extra columns have names that results use too."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4] + " more", None, "", " \n\t ", "Ünï çødé 😀.", "a " * 4000,
              "\n".join(["one line of five words"] * 6), "### $$ %% " * 9]
    rows = [(i, t, ["en", "de", None][i % 3], f"site{i % 7}" if i % 11 else None, 0.5, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0]], DOCS).repartition(3)


def pairs(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_quality_counts_match_a_plain_count(docs):
    texts = dict(docs.select("doc_id", "text").collect())
    for row in quality_rules.quality_verdicts(docs).collect():
        text = texts[row["doc_id"]] or ""
        words, places = WORDS.findall(text), defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert row[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                            len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_an_abstention_is_no_objection(spark):
    # Junk breaks the first rule only; the others abstain, as on a few clean texts.
    patterns = spark.createDataFrame([(1, 1, 1, 800), (-1, 0, 0, 100), (1, 0, 0, 5)],
                                     "a int, b int, c int, n bigint")
    odds = quality_rules.estimate_accuracies(patterns, ["a", "b", "c"])
    assert {r["n"]: r["odds"] > 0 for r in patterns.select("n", odds.alias("odds")).collect()} == {
        800: True, 100: False, 5: True}


@pytest.mark.parametrize("sizes", [{}, {"block_tokens": 700, "part_grams": 900}])
def test_log_probabilities_match_plain_backoff(docs, sizes):
    plain = docs.filter("text is null or text rlike '^[ -~\\n\\t]*$'")
    tokens = [(r["doc_id"], WORDS.findall((r["text"] or "").lower()) + [" "]) for r in plain.collect()]
    train = [t for i, t in tokens if zlib.crc32(str(i).encode()) % 5 != 1]
    seen = Counter(tuple(["^", *t][at:at + n]) for t in train for n in (1, 2, 3) for at in range(len(t) + 2 - n))
    total, weight = sum(map(len, train)), lm_scoring.BACKOFF_WEIGHT
    distinct = len({w for t in train for w in t})

    def chance(context, word):
        if not context:
            return (seen[word,] + 0.5) / (total + 0.5 * (distinct + 1))
        if len(context) == 2 and seen[context] < lm_scoring.STATE_COUNT:
            return chance(context[1:], word)
        return ((seen[*context, word] + weight * chance(context[1:], word)) / (seen[context] + weight))
    wanted = {i: tuple(sum(math.log10(chance(tuple(["^", *t][max(0, at + 1 - n):at + 1]), w))
                           for at, w in enumerate(t)) for n in (0, 2)) for i, t in tokens}
    rows = lm_scoring.score_texts(plain, **sizes).collect()
    assert len(rows) == len(tokens)
    for row in rows:
        assert row["train_tokens"] == total
        assert (row["base_score"], row["score"]) == pytest.approx(wanted[row["doc_id"]])


def test_lines_on_many_sites_go(spark):
    rows = [(i, f"own words of page {i} here\nall rights are reserved here\nshort", f"s{i % 5}")
            for i in range(10)] + [(10, None, "s1"), (None, "all rights are reserved here", None)]
    result = line_dedup.deduplicated_lines(spark.createDataFrame(
        rows, "doc_id bigint, text string, source string"))
    assert pairs(result) == sorted(
        [(i, f"own words of page {i} here\nshort", 1) for i in range(10)]
        + [(10, None, 0), (None, "", 1)], key=repr)


def test_one_copy_of_a_copied_article_stays(spark):
    article = "\n".join(" ".join(f"w{i}" for i in range(start, start + 30)) for start in (0, 40))
    rows = [(i, article, f"s{i}") for i in range(3, 12)] + [(None, article, "s1")]
    result = line_dedup.deduplicated_lines(spark.createDataFrame(
        rows, "doc_id bigint, text string, source string"))
    assert pairs(result) == sorted(
        [(3, article, 0), (None, "", 2)] + [(i, "", 2) for i in range(4, 12)], key=repr)


def test_a_long_passage_stays_in_one_document(spark):
    long, short = (" ".join(f"w{i}" for i in range(n)) for n in (51, 50))
    rows = [(i, f"{long}\n{short}\nown words of page {i}", "s1") for i in (7, 5, 6)]
    result = line_dedup.deduplicated_lines(spark.createDataFrame(
        rows, "doc_id bigint, text string, source string"))
    assert pairs(result) == [(5, rows[1][1], 0)] + [
        (i, f"{short}\nown words of page {i}", 1) for i in (6, 7)]


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav>Home</nav>", ""),
    ("<body><nav><a>Home</a></nav><div class='ad'>Buy now.</div><article><h1>A &amp; B</h1><p>One,"
     " two\n three.<p>Four.</article><aside>More.</aside><footer>End.</footer>",
     "A & B\nOne, two three.\nFour."),
    ("<div id=text><h2>Head</h2><p>Long <b>prose</b>, with stops. And more.</p><p>Short</p></div>"
     "<div class='comments'><p>First! A long comment, by a reader, with stops.</p></div>"
     "<script>var a = '<p>no</p>'</script>", "Head\nLong prose, with stops. And more.\nShort"),
    ("<article><p>Cut off he", "Cut off he"),
    ("<html class='no-sidebar'><body class='has-header-image menu'><main id=search><article class='comment'>"
     "<div class='entry-header'><h1>Head</h1></div><p>Prose, with stops.</p>"
     "<div class='wide ad-banner'>Buy.</div><div id=comments-area>First!</div></article></main></body></html>",
     "Head\nProse, with stops."),
    # No end tag of the head; the whole page in one form; comments as articles.
    ("<html><head><title>T</title><meta charset=utf-8><body><p>Prose, with stops.</body>", "Prose, with stops."),
    ("<body><form id=page><nav>Home</nav><main><p>Prose, with stops.</p></main></form></body>",
     "Prose, with stops."),
    ("<body><form id=page><div><p>" + "Prose, with stops. " * 9 + "</p></div></form><form>Your name</form></body>",
     ("Prose, with stops. " * 9).strip()),
    ("<form><p>Name</p><p>Password</p></form>", ""),
    ("<article><p>Prose, with stops.</p><article class=comment><p>First, a comment!</p></article></article>"
     "<article class='comment'><p>Second, a comment!</p></article>", "Prose, with stops."),
    # A list after loose paragraphs, but not a list of links.
    ("<body><ul><li>Top</ul><p>Long prose, with stops. And more.</p><p>More prose, with stops, and so on.</p>"
     "<ul><li>One</li><li>Two</li></ul><ul><li><a href=x>Imprint</a></ul></body>",
     "Long prose, with stops. And more.\nMore prose, with stops, and so on.\nOne\nTwo"),
    # Named words inside a sentence, an advert in it, and a label of its own.
    ("<article><p>The <span class='widget'>widget</span> works<span class=ad> Buy!</span>.</p>"
     "<div><span class=share>Share</span></div></article>", "The widget works."),
    ("<article><p>See <a href=\"x>this page</a> and <b class=\"y\">that</b>.</p></article>",
     "See this page and that."),
])
def test_main_text_of_pages(page, text):
    assert html_extraction.main_text(page) == text


def test_ratios_pick_the_content_where_no_tag_names_it():
    # An invented page of plain divs: short labels around long sentences.
    labels = "".join(f"<div><div><a href={i}>Item {i}</a></div></div>" for i in range(30))
    prose = [f"Sentence {i} is long enough, has stops, and goes on for a while." for i in range(5)]
    page = f"<body><div>{labels}</div><div><section>{''.join(f'<p>{p}</p>' for p in prose)}</section></div></body>"
    assert html_extraction.main_text(page) == "\n".join(prose)


def test_deeply_nested_pages_take_linear_time():
    def steps(depth):
        reader = html_extraction.PageReader("<div>x" * depth)
        return len(reader.paths.tag) + len(reader.blocks)
    assert steps(50_000) == 2 * 50_000 + 1
    assert html_extraction.main_text("<div>" * 50_000 + "Prose, with stops.") == "Prose, with stops."


def test_main_text_of_a_table(spark):
    page = "<article><p>Ünï, çødé 😀.</article>"
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, "x"), (None, "v", "", "x")]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    assert pairs(html_extraction.extract_main_text(frame)) == sorted(
        [(1, "u", "Ünï, çødé 😀.", 12)] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=repr)
    assert html_extraction.extract_main_text(frame.filter("page_id > 5")).collect() == []


def test_languages_of_held_out_documents(spark, sf001):
    frame = jobs.read_text_table(spark, sf001, "documents")
    rows = language_id.identify_languages(frame).join(frame.select("doc_id", "lang"), "doc_id").filter(
        "held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_every_language_is_learned_however_many_there_are(spark, monkeypatch):
    # Invented languages of three letters each, and one text longer than a reference.
    monkeypatch.setattr(language_id, "LANGUAGE_CHARS", 1_000)
    monkeypatch.setattr(language_id, "ALL_CHARS", 3_000)
    rng = random.Random(2)
    rows = [(12 * n + i, "".join(rng.choices("abcdefghijklmnopqrstu"[3 * n:3 * n + 3] + " ", k=1_500 if n == 4 else 700)),
             f"l{n}") for n in range(7) for i in range(12)]
    frame = spark.createDataFrame([*rows, rows[0], (None, None, None), (None, None, None)],
                                  "doc_id bigint, text string, lang string")
    found = language_id.identify_languages(frame).select("doc_id", "lang_pred", "score").collect()
    assert sorted((r[0] is None, r[0] or 0, r[1]) for r in found) == sorted(
        [(False, i, lang) for i, _, lang in [*rows, rows[0]]] + [(True, 0, "und")] * 2)
    monkeypatch.setattr(language_id, "ALL_CHARS", 100_000)
    assert pairs(language_id.identify_languages(frame).select("doc_id", "lang_pred", "score")) == sorted(
        map(tuple, found), key=repr)


def test_languages_of_many_scripts(spark):
    # Invented words; each language draws its letters from its own script.
    scripts = {"latin": "a", "greek": "α", "cyrillic": "а", "armenian": "ա", "hebrew": "א", "arabic": "غ",
               "devanagari": "क", "thai": "ก", "georgian": "ა", "korean": "가", "chinese": "一", "gothic": "𐌰"}
    rng = random.Random(3)

    def text(first, words):
        letters = [c for c in map(chr, range(ord(first), ord(first) + (2_000 if first in "가一" else 24)))
                   if c.isalpha()]
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))
    rows = [(20 * n + i, text(first, 80), name) for n, (name, first) in enumerate(scripts.items())
            for i in range(20)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = dict(language_id.identify_languages(frame).select("doc_id", "lang_pred").collect())
    assert [found[i] for i, _, _ in rows] == [name for _, _, name in rows]


def test_texts_without_letters_have_no_language(docs):
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs).collect()}
    assert [found[i] for i in (63, 64, 65, 69)] == ["und"] * 4


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = jobs.read_text_table(spark, folder, "labels")
    rows = jobs.document_toxicity(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    found = [r["toxic"] for r in rows if r["predicted"]]
    assert sum(found) >= 0.9 * len(found)
    assert sum(found) >= 0.8 * sum(r["toxic"] for r in rows)


def test_swapped_terms_keep_their_score():
    # Invented labels: feature 1, a group's name, occurs mostly in toxic rows.
    rows = [[0, 1]] * 30 + [[1]] * 5 + [[2]] * 5 + [[]] * 60
    labels = np.array([1.0] * 30 + [0.0] * 70)
    swaps = [(i, [2 if f == 1 else f for f in rows[i]]) for i in range(35)]
    weights, _ = toxicity.fit_weights(rows, labels, swaps, 3)
    plain, _ = toxicity.fit_weights(rows, labels, [], 3)
    assert abs(weights[1] - weights[2]) < 0.5 * abs(plain[1] - plain[2])
    assert weights[0] > 1


def test_contamination_in_blocks_and_offsets(spark):
    item = " ".join(f"w{i}" for i in range(20))
    bench = spark.createDataFrame([("a", item), ("b", "Only four words, here"), ("c", None), (None, "zz yy")],
                                  "item_id string, text string")
    rows = [(1, "É intro. " + item.upper().replace(" ", ", ") + " end"), (2, "only FOUR words here " + "x " * 96),
            (3, "w1 w2 w3"), (4, None), (5, "zz  yy"), (5, "zz  yy")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole = decontamination.contamination_report(frame, bench)
    found = {r["doc_id"]: r for r in whole.collect()}
    assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["n_items"], found[i]["contaminated"])
            for i in range(1, 6)] == [(23, 20, 1, True), (100, 4, 1, False), (3, 0, 0, False),
                                      (0, 0, 0, False), (2, 2, 0, True)]
    (start, end), = found[1]["text_spans"]
    assert rows[0][1][start:end].startswith("W0, W1") and rows[0][1][start:end].endswith("W19")
    blocks = decontamination.find_items(frame, bench, ["doc_id"], "found", block_words=3)
    assert pairs(blocks.select("doc_id", "found.n_hit")) == pairs(whole.select("doc_id", "n_hit"))
    assert pairs(decontamination.drop_contaminated(frame, bench).select("doc_id")) == [(2,), (3,), (4,)]


def test_trie_join_finds_the_groups_of_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(10):
        bits = rng.integers(0, 2 ** 63, 4, dtype=np.uint64)[rng.integers(0, 4, 200)]
        for _ in range(6):
            bits = bits ^ np.where(rng.random(200) < 0.7, np.uint64(1) << rng.integers(0, 64, 200).astype(
                np.uint64), np.uint64(0))
        bucket = rng.integers(0, 3, 200)
        order = np.lexsort((bits, bucket))
        bits, bucket = bits[order], bucket[order]
        near = (np.bitwise_count(bits[:, None] ^ bits) <= 4) & (bucket[:, None] == bucket)
        label = np.arange(200)
        while True:
            lower = np.where(near, label, 200).min(1)
            if (lower == label).all():
                break
            label = lower
        assert simhash.trie_links(bucket, bits).tolist() == label.tolist()


def test_near_duplicate_groups(docs):
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert found[60]["component_id"] == found[61]["component_id"] == 3
    assert {found[i]["fingerprint"] for i in (63, 64, 65)} == {"0" * 16}
    bits = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    for i, a in bits.items():
        for j, b in bits.items():
            if (a ^ b).bit_count() <= 4:
                assert found[i]["component_id"] == found[j]["component_id"]
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in found.values()})


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 3000])
def test_token_codes_give_back_every_id_and_range(count):
    rng = np.random.default_rng(count)
    ids = (rng.integers(0, 2 ** 31, count) >> rng.integers(0, 31, count)).astype(np.uint32)
    codes = token_codes.TokenCodes(token_codes.encode_ids(ids))
    assert [codes[i] for i in range(0, count, 7)] == ids[::7].tolist()
    for start, end in [(0, count), (count // 3, count // 2), (count, count)]:
        assert codes.read(start, end).tolist() == ids[start:end].tolist()


def test_token_files_hold_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: r["doc_id"])
    start, wanted = 0, []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        wanted.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert pairs(token_codes.tokenize_documents(docs, jobs.tokenizer_path())) == sorted(wanted, key=repr)


def test_raking_meets_all_marginals(spark):
    cells = spark.createDataFrame([(s, lang, "", 100 + 40 * i) for i, (s, lang) in enumerate(
        [("a", "en"), ("a", "de"), ("b", "en"), ("b", "de")])], "source string, lang string, topic string, tokens bigint")
    targets = {"source": spark.createDataFrame([("a", 0.7), ("b", 0.3)], "value string, wanted double"),
               "lang": spark.createDataFrame([("en", 0.4), ("de", 0.6)], "value string, wanted double")}
    weights = {(r["source"], r["lang"]): r["weight"] for r in mixing.rake(cells, targets).collect()}
    assert weights["a", "en"] + weights["a", "de"] == pytest.approx(0.7, abs=0.01)
    assert weights["a", "en"] + weights["b", "en"] == pytest.approx(0.4, abs=0.01)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.filter("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    for result in (quality_rules.quality_verdicts(none), lm_scoring.score_texts(none),
                   line_dedup.deduplicated_lines(none), language_id.identify_languages(none),
                   mixing.mixing_plan(none), toxicity.toxicity_scores(none, labels),
                   decontamination.contamination_report(none, bench),
                   simhash.near_duplicate_groups(none),
                   token_codes.tokenize_documents(none, jobs.tokenizer_path())):
        assert result.collect() == []


def test_pipeline_keeps_columns_and_drops_planted_documents(spark, sf001):
    frame = jobs.read_text_table(spark, sf001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, frame, sf001).columns == frame.columns, name
    assert 0 < corpus_pipeline.run(spark, sf001).count() < frame.count()
