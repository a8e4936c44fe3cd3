"""Rules, scans, extraction, classification and packing on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from homesift.llm import decontaminate, html_text, license_scan, packing, quality_classifier, quality_rules, secret_scan


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")


def test_text_counts(spark):
    phrase = "a b c d e f g h"
    texts = [f"{phrase} x {phrase} ##", None, "", "one\ntwo\n\n\none\n|!", "z " * 30]
    measured, name = quality_rules.measure(frame(spark, texts))
    got = [tuple(r[name][f] for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks"))
           for r in measured.orderBy("doc_id").collect()]
    assert got == [(18, 19, 2, 0, 16, 0), (0,) * 6, (0,) * 6, (4, 11, 1, 1, 0, 2), (30, 30, 0, 0, 30, 0)]


def test_cutoffs_are_certified_only_with_enough_good_documents(spark):
    """Every certified cutoff passes the binomial bound; a small stratum gets none."""
    rows = [("big", i % 2, i, 50 if i % 2 == 0 else 0) for i in range(6000)] + [("small", i % 2, i, 50 * (1 - i % 2)) for i in range(40)]
    counts = F.struct(*[F.lit(100).cast("long").alias(c) if c in ("n_words", "word_chars", "n_lines") else
                        (F.col("bad") if c == "n_symbols" else F.lit(0)).cast("long").alias(c) for c in quality_rules.COUNTS])
    labelled = spark.createDataFrame(rows, "stratum string, good int, copy long, bad int").withColumn("counts", counts)
    found = quality_rules.certified_cutoffs(labelled, "counts", "good", "stratum", "copy").collect()
    assert [(r["stratum"], r["rule"], r["cutoff"]) for r in found] == [("big", "symbols", 0.4)]


def test_small_strata_get_cutoffs_for_all_rules_together(spark):
    """500 good documents certify a setting at 1%; 150 do so only together with another stratum's 350."""
    sizes = {"a": 500, "b": 500, "c": 350, "d": 150}
    rows = [(s, int(i < n), i, 12 * (i >= n and i % 2), 50 * (i >= n and 1 - i % 2)) for s, n in sizes.items() for i in range(n + 40)]
    counts = F.struct(*[F.lit(100).cast("long").alias(c) if c in ("n_words", "word_chars", "n_lines") else
                        F.col({"n_symbols": "symbols", "n_dup_lines": "lines"}.get(c, "zero")).cast("long").alias(c)
                        for c in quality_rules.COUNTS])
    labelled = (spark.createDataFrame(rows, "stratum string, good int, copy long, symbols int, lines int")
                .withColumn("zero", F.lit(0)).withColumn("counts", counts))
    found = quality_rules.certified_cutoffs(labelled, "counts", "good", "stratum", "copy").collect()
    assert sorted((r["stratum"], r["rule"], r["cutoff"]) for r in found) == [
        (s, rule, cutoff) for s in sizes for rule, cutoff in (("repeated_lines", 0.3), ("symbols", 0.1))]
    assert quality_rules.texts_needed(0.01, 0.05 / 4) == 437


def test_secrets_and_their_places(spark):
    """All credentials here are made up for the test."""
    rnd = random.Random(5)
    known = ["token = " + "".join(rnd.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    upper = "".join(rnd.choice("0123456789abcdef") for _ in range(20)) + "-" + "".join(rnd.choice("0123456789") for _ in range(19))
    texts = known + [f"é {upper} end", 'API_KEY: "abc" secret=token:abcdefgh', "AKIA" + "B2" * 8, None, "plain words only"]
    found, name = secret_scan.scan_secrets(frame(spark, texts))
    got = {r["doc_id"]: [tuple(s) for s in r[name]] for r in found.collect()}
    assert got[0] == [("assign", 0, 48), ("hex", 8, 48)]
    assert got[61] == []
    assert got[62] == [("access", 0, 20)]
    assert got[63] == got[64] == []


def test_secrets_are_found_by_an_inferred_format_alone(spark):
    """Keys of a made-up service, labelled where a key word stands before them, found bare elsewhere."""
    rnd = random.Random(8)

    def key() -> str:
        return "kx-" + "-".join("".join(rnd.choice("QRSTUVWX") for _ in range(4)) + str(rnd.randrange(1000, 9999)) for _ in range(3))

    bare = key()
    texts = [f"wonderful mountains password: {key()} everywhere tomorrow" for _ in range(80)]
    texts += [f"é wonderful {bare} mountains", "understanding-of-chapter-12 wonderfulmountains", "1234567890123456789"]
    found, name = secret_scan.scan_secrets(frame(spark, texts))
    got = {r["doc_id"]: [tuple(s) for s in r[name]] for r in found.collect()}
    assert all([kind for kind, *_ in got[i]] == ["assign"] for i in range(80))
    assert got[80] == [("format", 12, 12 + len(bare))]
    assert got[81] == got[82] == []


def test_an_automaton_generalises_its_examples():
    rnd = random.Random(1)
    examples = ["".join(rnd.choice("0123456789abcdef") for _ in range(32)) for _ in range(400)]
    automaton = secret_scan.Automaton(examples)
    assert sum(1 for c in automaton.count if c) > len(automaton.next[0])
    fresh = "".join(rnd.choice("0123456789abcdef") for _ in range(32))
    assert automaton.log_likelihood(fresh) > automaton.log_likelihood("thisisanordinarylongwordwithoutit") + 1
    assert math.isfinite(automaton.log_likelihood("x"))


def test_formats_are_learned_to_the_end_of_their_examples():
    """Made-up strings that are digits for 60 places and then letters."""
    rnd = random.Random(9)
    strings = ["".join(rnd.choices("0123456789", k=60)) + "".join(rnd.choices("ghijk", k=20)) for _ in range(400)]
    learned = secret_scan.Automaton(strings)
    assert learned.log_likelihood(strings[0]) > learned.log_likelihood(strings[0][:60] + "-" * 20) + 0.3


def test_licenses_by_priority_and_containment(spark):
    texts = ["Under the GNU Lesser General Public License, v2.1.", "MIT License; CC-BY-SA 4.0", "licence? no", None, "",
             "gnu general public license gnu general public license"]
    scanned, name = license_scan.scan_licenses(frame(spark, texts))
    rows = [r[name] for r in scanned.orderBy("doc_id").collect()]
    assert [d["label"] for d in rows[0]["detections"]] == ["lgpl-2.1"]
    assert sorted(d["label"] for d in rows[1]["detections"]) == ["cc-by-sa-4.0", "mit"]
    assert sorted((p["first"], p["label"]) for p in rows[1]["phrases"]) == [(0, "mit"), (2, "cc-by")]
    assert [p["first"] for p in rows[5]["phrases"]] == [0, 4]
    assert [r["n_words"] for r in rows] == [9, 7, 2, 0, 0, 8]


def test_every_license_name_holds_a_keyword_of_its_rule():
    """Random strings that fit a rule's pattern must pass the rule's keyword test."""
    hypothesis = pytest.importorskip("hypothesis")

    @hypothesis.settings(max_examples=600, deadline=None, database=None)
    @hypothesis.given(hypothesis.strategies.data())
    def check(data):
        rule = data.draw(hypothesis.strategies.sampled_from(license_scan.signature_rules()))
        name = data.draw(hypothesis.strategies.from_regex(rule.pattern, fullmatch=True))
        assert any(k in name for k in rule.keywords) and all(len(k) >= 3 for k in rule.keywords)

    check()


def test_each_name_and_sentence_is_told_from_a_near_miss(spark):
    """Each license name and typical sentence is found as it stands, and not with another letter before it."""
    known = [*license_scan.NAMES.items(), *license_scan.SENTENCES.items()]
    texts = [f"see: {lead}{name.replace(' ', ', ', 1).capitalize()}." for name, _ in known for lead in ("", "q")]
    scanned, out = license_scan.scan_licenses(frame(spark, texts).repartition(8))
    found = {r["doc_id"]: [(d["first"], d["end"], d["label"]) for d in r[out]["detections"]] for r in scanned.collect()}
    for i, (name, label) in enumerate(known):
        whole = (1, 1 + len(name.split()), label)
        # A version or a name inside a sentence may say more than the sentence.
        assert whole in found[2 * i] or (name in license_scan.SENTENCES and found[2 * i]), name
        assert whole not in found[2 * i + 1], name
    assert len(license_scan.signature_rules()) > 300


def test_every_rule_passes_the_common_keyword_test():
    pattern = re.compile(license_scan.KEYWORDS.removeprefix("(?i)"), re.IGNORECASE)
    assert [name for name in (*license_scan.NAMES, *license_scan.SENTENCES) if not pattern.search(name)] == []


def test_licenses_in_a_text_that_names_thousands(spark):
    """Every mention counts, and signs that are no part of a word separate words."""
    texts = ["mit license, gpl v2.0 or " * 4000, "_cc_by_", "xcc by", "gpl\u2014v2"]
    scanned, name = license_scan.scan_licenses(frame(spark, texts))
    rows = [r[name] for r in scanned.orderBy("doc_id").collect()]
    assert [p["first"] for p in rows[0]["phrases"]] == list(range(0, 4000 * 6, 6))
    labels = [(d["first"], d["label"]) for d in rows[0]["detections"]]
    assert labels == [(6 * i + k, label) for i in range(4000) for k, label in ((0, "mit"), (2, "gpl-2.0"))]
    assert [[p["label"] for p in r["phrases"]] for r in rows[1:]] == [["cc-by"], [], []]


def test_items_are_found_with_changed_words(spark):
    rnd = random.Random(2)
    item = [f"w{rnd.randrange(10**6)}" for _ in range(40)]
    changed = item[:5] + ["new"] + item[5:20] + item[21:30] + ["other"] + item[31:]
    too_far = [w if i % 7 else "x" for i, w in enumerate(item)]
    texts = [" ".join(["pad"] * 7 + changed + ["pad"]), " ".join(item).upper(), " ".join(too_far), None, ""]
    items = spark.createDataFrame([(9, " ".join(item)), (9, " ".join(item)), (10, None), (11, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["n_errors"]) for r in decontaminate.find_items(frame(spark, texts), items).collect()}
    assert got == {(0, 9, 3), (1, 9, 0)}


def test_short_items_are_found_unchanged_and_leak_as_lines_of_their_own(spark):
    items = spark.createDataFrame([(1, "Who rules?"), (2, ""), (3, None), (4, "one two three four five six seven eight nine")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "they ask who  rules? often"), (2, "a\n who RULES? \nb"), (3, None), (4, "x one two three four five six seven eight nine"),
                                  (5, "who really rules?"), (6, "")], "doc_id long, text string")
    found = {tuple(r) for r in decontaminate.find_items(docs, items).collect()}
    assert found == {(1, 1, 0, 4), (2, 1, 0, 3), (4, 4, 0, 10)}
    assert {r["doc_id"] for r in decontaminate.without_leaks(docs, items).collect()} == {1, 3, 5, 6}


def test_sequence_numbers_of_all_rounds_differ():
    tasks = [packing._task_number(level, part) for level in range(3) for part in (0, 1, 2**18 - 1, 2**18, 10_000_000)]
    assert len(set(tasks)) == len(tasks) and max(tasks) << packing.COUNTER_BITS < 2**63
    with pytest.raises(ValueError, match="tasks"):
        packing._task_number(0, 1 << packing.TASK_BITS)


def test_bit_parallel_distance_equals_the_table():
    rnd = random.Random(3)
    for _ in range(500):
        pattern = [rnd.randrange(4) for _ in range(rnd.randrange(1, 12))]
        text = [rnd.randrange(4) for _ in range(rnd.randrange(20))]
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        symbols: dict[int, int] = {}
        for i, a in enumerate(pattern):
            symbols[a] = symbols.get(a, 0) | 1 << i
        assert decontaminate.closest_end(symbols, len(pattern), text)[0] == min(row)


def test_main_text_of_pages(spark):
    article = ("<nav><a>Home</a></nav><article><header><h1>T&amp;C</h1></header><p>One\n two<p>Three <b>bold</b><br>four"
               "<aside>ad</aside><div class='comments'><p>me too</p></div></article><footer>f</footer>")
    site = "<div><ul><li>Start<li>More</ul></div><div><p>Own text {}</p></div><script>x='</p>'</script>"
    rows = [(0, "http://a.example/1", article), (1, None, None), (2, "http://a.example/2", "")] + [
        (10 + i, f"http://b.example/{i}", site.format(i)) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page"]: r["text"] for r in html_text.main_texts(pages).collect()}
    assert got[0] == "T&C\nOne two\nThree bold four"
    assert got[1] == got[2] == ""
    assert [got[10 + i] for i in range(8)] == [f"Own text {i}" for i in range(8)]


def test_copied_articles_stay_and_repeated_parts_inside_articles_go(spark):
    """Host a prints one made-up article six times; host b repeats a plain paragraph in every article."""
    copy = "<body><div><article><div><h1>Tides</h1><p>The sea rises.</p></div></article></div></body>"
    plain = "<body><div><h1>Tides</h1><p>The sea rises.</p></div></body>"
    own = "<main><h2>Summary</h2><p>Report {}</p><div><h3>Who we are</h3><p>A made-up office.</p></div></main>"
    rows = [(i, f"http://a.example/{i}", copy) for i in range(6)] + [(10 + i, f"http://b.example/{i}", own.format(i)) for i in range(6)]
    rows += [(20 + i, f"http://c.example/{i}", plain) for i in range(6)]
    got = {r["page"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in (*range(6), *range(20, 26))] == ["Tides\nThe sea rises."] * 12
    assert [got[10 + i] for i in range(6)] == [f"Summary\nReport {i}" for i in range(6)]


def test_menus_go_because_they_recur(spark):
    """Made-up pages of a site, judged by repetition alone: what is the same on each goes, what differs stays."""
    page = ("<nav><ul><li>Start<li>Sea</ul></nav><div><span class='ad'>Buy {0}</span></div><div><span class='ad'>Buy it</span></div><article><h1>Tides {0}</h1><p>Rise {0}</p></article>"
            "<footer><p>All about tides</p></footer>")
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)] + [(9, "http://b.example/", page.format(9))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page"]: r["text"] for r in html_text.main_texts(pages, templates_only=True).collect()}
    assert [got[i] for i in range(6)] == [f"Buy {i}\nTides {i}\nRise {i}" for i in range(6)]
    assert got[9] == "Start\nSea\nBuy 9\nBuy it\nTides 9\nRise 9\nAll about tides"
    got = {r["page"]: r["text"] for r in html_text.main_texts(pages.withColumn("host", F.lit("x"))).collect()}
    assert [got[i] for i in (*range(6), 9)] == [f"Tides {i}\nRise {i}" for i in (*range(6), 9)]
    assert html_text.main_texts(pages.limit(0)).count() == 0


def test_unclosed_elements_cost_no_more_than_their_number():
    blocks, subtrees = html_text.page_blocks("<div>x" * 20_000)
    assert len(blocks) == len(subtrees) == 20_000 and len({value for value, _, _ in subtrees}) == 20_000
    assert [end - first for _, first, end in subtrees] == list(range(1, 20_001))


def test_only_whole_names_drop_a_part_and_never_the_article():
    def texts(source: str) -> list[str]:
        return [text for text, _, dropped in html_text.page_blocks(source)[0] if not dropped]

    assert texts("<div class='content with-sidebar'><p>a</p><div class='sidebar-left x'>b</div></div>") == ["a"]
    assert texts("<section id='related-work'><h2 id=search>a</h2><p>b</p></section><div id='comments'>c</div>") == ["a", "b"]
    assert texts("<form><div class='sidebar'><nav>n</nav><main><p>a</p><aside>b</aside></main></div></form>") == ["a"]
    assert texts("<article>a</article><div class='comments'><article>b</article></div>") == ["a"]


def test_the_classifier_learns_from_a_part_of_the_text(spark):
    """Half of the made-up documents hold one shouted passage; only held-out ones are judged."""
    rnd = random.Random(4)

    def text(bad: bool) -> str:
        passages = [" ".join(rnd.choice(["the", "of", "sea", "tree", "house", "runs", "blue"]) for _ in range(64)) for _ in range(4)]
        if bad:
            passages[rnd.randrange(4)] = "BUY NOW!! " * 32
        return " ".join(passages)

    rows = [(i, text(i % 2 == 0), i % 2) for i in range(300)] + [(300, None, None), (301, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = quality_classifier.train(docs.where("doc_id < 200").unionAll(docs.where("doc_id < 20")), docs.select("doc_id", "good"))
    scored, name = quality_classifier.score_texts(docs, model)
    score = {r["doc_id"]: r[name] for r in scored.collect()}
    assert np.mean([(score[i] >= 0.5) == (i % 2 == 1) for i in range(200, 300)]) >= 0.95
    assert score[300] == score[301] and 0 <= score[300] <= 1


def test_a_passage_is_encoded_by_its_own_words_alone():
    rnd = random.Random(3)
    words = [rnd.choice(["sea ", "é|#$ ", "TREE\n\n", "x ", "1234, "]) for _ in range(64 * 3 + 5)]
    passages = ["".join(words[at:at + 64]) for at in range(0, len(words), 64)]
    texts = pa.array(["some words", "".join(words), None, " ", passages[2]])
    (features, text_of), = quality_classifier.encode_passages(texts)
    assert text_of.tolist() == [0, 1, 1, 1, 1, 2, 3, 4]
    alone = np.concatenate([f for f, _ in quality_classifier.encode_passages(pa.array(passages))])
    np.testing.assert_array_equal(features[1:5], alone)
    np.testing.assert_array_equal(features[7], alone[2])


def test_training_uses_no_more_than_its_bounds(spark, monkeypatch):
    """Each made-up text has its own number of passages, so the fitted ones can be told from their sizes."""
    rows = [(i, "w " * (64 * (i + 1)), i % 2) for i in range(12)]
    docs, seen = spark.createDataFrame(rows, "doc_id long, text string, good int"), []
    monkeypatch.setattr(quality_classifier.AttentionModel, "fit", lambda self, features, bag, good: seen.append((np.bincount(bag).tolist(), len(good))))
    labels = docs.select("doc_id", "good").unionAll(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, good int"))
    quality_classifier.train(docs, labels)
    quality_classifier.train(docs, labels, sample=4)
    quality_classifier.train(docs, labels, longest=128 * 5)
    quality_classifier.train(docs, labels, sample_bytes=128 * 20)
    assert sorted(seen[0][0]) == list(range(1, 13)) and seen[1][1] == 4
    assert sorted(seen[2][0]) == [1, 2, 3, 4, 5] and sum(seen[3][0]) <= 20


def test_slopes_of_the_attention_model_match_differences():
    rnd = np.random.default_rng(0)
    model = quality_classifier.AttentionModel()
    x, bag, good = rnd.normal(size=(9, quality_classifier.N_FEATURES)), np.repeat([0, 1, 2], 3), np.array([0, 1, 1])

    def loss() -> float:
        p = model.predict(x, bag, 3)
        return float(-(good * np.log(p) + (1 - good) * np.log(1 - p)).mean())

    slopes = model._slopes(x, bag, good, np.ones(3))
    for name in ("encode_bias", "attend", "gate", "pick", "bias"):
        weights, at = model.weights[name], (0,) * model.weights[name].ndim
        weights[at] += 1e-5
        high = loss()
        weights[at] -= 2e-5
        assert slopes[name][at] == pytest.approx((high - loss()) / 2e-5, abs=1e-6)
        weights[at] += 1e-5


def test_packing_keeps_every_token_once_and_wastes_little(spark):
    tokenizers = pytest.importorskip("tokenizers")
    rnd = random.Random(6)
    texts = [" ".join(rnd.choice(["the", "sea,", "naïve", "x\n\ny", "don't", "", "12345", "🙂"]) for _ in range(rnd.randrange(900)))
             for _ in range(150)] + [None, "", " ", "a  b", "x <|endoftext|> y<|endoftext|>"]
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(frame(spark, texts).repartition(4), packing.rank_file()).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert zlib.crc32(b"".join(own.token_ids)) == zlib.crc32(ids.tobytes())
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and set(own.doc_tokens) == {len(ids)}
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == (window.length.cumsum() - window.length).tolist() and window.length.sum() <= 1024
    full = pieces.groupby("sequence_id").length.sum()
    assert (full < 1024).sum() <= packing.OPEN_WINDOWS


def test_word_hashes_tell_words_and_windows_apart():
    from homesift.llm import word_hashes

    rnd = random.Random(1)
    texts = ["".join(rnd.choice("ab \t\né") for _ in range(rnd.randrange(40))) for _ in range(800)] + [None, "", " a"]
    words = [w for t in texts for w in (t or "").encode().split()]
    found = word_hashes.hash_words(pa.array(texts))
    assert found.counts.tolist() == [len((t or "").encode().split()) for t in texts]
    for size in (1, 3, 10, 20):
        sums = word_hashes.window_sums(found.hashes, size)
        by_hash = {(tuple(words[i:i + size]), int(sums[i])) for i in range(len(words) - size + 1)}
        assert len(by_hash) == len({w for w, _ in by_hash}) == len({h for _, h in by_hash})
