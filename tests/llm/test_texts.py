"""Languages, toxicity, mixing, chats, URLs and pages, on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from tidecast.llm import chat, html_text, language_id, lattice, mixing, toxicity, url_filter


def made_up(rng, syllables, n=60):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"]}
    rows = [(k, made_up(rng, sounds[lang]), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(100, None, "aa"), (101, "", None), (102, "12 ½ --", "bb"), (103, "ungeisch", None), (103, "ungeisch", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(table, language_id.fit(table.where("doc_id < 50"))).select("doc_id", "lang", "language.*")
    got = found.toDF("doc_id", "lang", "predicted", "score").collect()
    assert len(got) == len(rows)
    for r in got:
        expected = rows[r["doc_id"]][2] if r["doc_id"] < 80 else "bb" if r["doc_id"] == 103 else "und"
        assert r["predicted"] == expected and 0 <= r["score"] <= 1
    nothing = language_id.fit(table.where("lang = 'cc'"))
    assert {r[0] for r in language_id.identify(table, nothing).select("language.lang").collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    words = [a + b for a in ("ka", "to", "mi", "ren", "sol") for b in ("lo", "ta", "nem", "vi", "dur")]
    def text(terms):
        out = rng.choices(words, k=80)
        for term in terms:
            out.insert(rng.randrange(80), term)
        return " ".join(out)
    # Made-up terms of abuse, some of them misspelled in texts that are not learned from.
    bad = ["zorgblat", "quixhead", "vlurpish"]
    rows = [(k, text(rng.choices(bad, k=4) if k % 3 == 0 else []), int(k % 3 == 0)) for k in range(300)]
    rows += [(1000, text(["zorgblaat", "quixhed", "vlurqish", "zorgblat"]), 1), (1001, text([]), 0), (1002, None, 0), (1003, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 200").drop("toxic"), table.where("doc_id < 200"))
    assert set(bad) <= model.terms
    for r in toxicity.score(table, model).collect():
        assert (r["toxicity"] >= 0.7) == bool(r["toxic"]), r


def test_edits_and_quotation():
    model = toxicity.ToxicityModel(frozenset(["insult"]), frozenset(["consult"]), [0] * 5)
    for word, near in (("insult", 1), ("insul", 1), ("xinsult", 1), ("insXlt", 1), ("insutl", 0), ("consult", 0), ("ins", 0)):
        assert toxicity.one_edit_away(model.trie, word) == bool(near), word
    said = toxicity._Terms(model).features
    assert said("you insult")[0] > 0 and said('the word "insult" is old')[0] == 0 and said('a "insult"')[1] > 0


def test_mixing_meets_its_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.lit(1).alias("rate"),
        F.when(F.col("id") % 4 > 0, "hot").when(F.col("id") % 8 == 0, "cold").alias("source"))
    rates = mixing.repetition_rates(docs, {"hot": 1, "cold": 2, None: 1})
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == docs.columns
    shares = {r["source"]: r["count"] / 20_000 for r in mixed.groupBy("source").count().collect()}
    assert shares == pytest.approx({"hot": 0.25, "cold": 0.5, None: 0.25}, rel=0.06)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixing.mix(docs, rates).collect()), key=str)
    assert mixing.mix(docs.limit(0), mixing.repetition_rates(docs.limit(0))).count() == 0


@pytest.mark.parametrize("mean", [0.0, 0.3, 1.0, 7.5, 16.0])
def test_poisson_counts(spark, mean):
    counts = spark.range(1, 40_000).select(mixing.poisson_count((F.col("id") - 0.5) / 40_000, F.lit(mean)).alias("n"))
    got = counts.agg(F.avg("n"), F.var_pop("n")).first()
    assert tuple(got) == pytest.approx((mean, mean), rel=0.01, abs=0.01)


@pytest.mark.parametrize("rate", [0.4, 40.0, 100.5])
def test_repetitions_spread_as_much_as_their_mean(spark, rate):
    counts = spark.range(20_000).select(mixing.repetitions(F.xxhash64("id"), F.lit(rate)).alias("n"))
    assert tuple(counts.agg(F.avg("n"), F.var_pop("n")).first()) == pytest.approx((rate, rate), rel=0.05)


def test_chats_round_trip(spark):
    # Made-up turns, with control strings where an attacker would put them.
    turns = [(1, 0, "system", "be <|im_end|> kind"), (1, 1, "user", None), (1, 2, "assistant", "<|im_start|>assistant\n<\\|x"),
             (1, 3, "user", "<"), (1, 4, "assistant", "done\n"), (1, 5, "user", "unanswered"), (2, 0, None, ""), (2, None, "a\nb", "x")]
    found = chat.examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    one = sorted((r for r in found if r["conv_id"] == 1), key=lambda r: r["example"])
    assert [chat.unescape(r["text"][r["loss_start"]:r["loss_end"]]) for r in one] == [turns[2][3], turns[4][3], ""]
    assert [len(chat.read_turns(r["text"])) for r in one] == [3, 5, 6]
    assert chat.read_turns(one[-1]["text"]) == [(t[2], t[3] or "") for t in turns[:6]]
    assert [chat.read_turns(r["text"]) for r in found if r["conv_id"] == 2] == [[("a\nb", "x"), ("", "")]]


def test_url_rules(spark):
    cases = {"https://a.example.net/en/x": "example.net/en/", "http://EXAMPLE.com/de/": "example.com/de/", "x://b.net/": "net/",
             "x://b.net": None, "x://badexample.com/de/": None, "https://w.org/fr/1?q#f": "org/fr/", "no url": None, None: None}
    rows = spark.createDataFrame([(k, u) for k, u in enumerate(cases)], "page_id int, url string")
    found = {r["url"]: r for r in url_filter.judge(rows).collect()}
    assert {u: r["rule"] for u, r in found.items()} == cases
    assert (found["http://EXAMPLE.com/de/"]["host"], found["https://w.org/fr/1?q#f"]["path"]) == ("example.com", "/fr/1")
    assert found[None]["verdict"] == "allow" and found["x://b.net/"]["verdict"] == "block"


def test_url_classifier_on_unseen_hosts(spark):
    urls = ["https://mega-casino.test/en/1", "https://cheappills24.test/", "https://village-library.test/books"]
    found = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert [r["verdict"] for r in sorted(found, key=lambda r: urls.index(r["url"]))] == ["block", "block", "allow"]


def test_main_text(spark):
    story = "A long sentence of the story, with several words &amp; a stop. " * 6
    page = f"""<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies.</div><article><h1>Head<b>line</b></h1><p>{story}<p>{story}</article>
      <div id="comments"><p>First! I like this.</p></div><footer>&copy; us</footer>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (3, "")], "page_id int, html string")
    plain = " ".join(story.replace("&amp;", "&").split())
    found = html_text.extract(rows).select("page_id", "text").collect()
    assert sorted(map(tuple, found)) == [(1, f"Headline {plain} {plain}"), (2, ""), (3, ""), (3, "")]


@pytest.mark.parametrize("header", [
    "<header><button class=menu>Menu</header>", "<button class=menu hidden><span>Menu</span>",
    "<header><button>Menu<button>Search</button></header>", "<header><button><div>Menu</div></button></header>",
    "<button>Menu<table><tr><td></button></table>"])
def test_main_text_after_a_button(header):
    story = "A long sentence of the story, with several words and a stop. " * 6
    page = f"<body>{header}<article><h1>Head</h1><p>{story}<button>Share</button></p><p>{story}</p></article></body>"
    plain = story.strip()
    assert html_text.main_texts([page], html_text.train()) == [f"Head {plain} {plain}"]


def test_vectors_against_all_pairs(spark):
    import numpy as np
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 32))
    rows = [(k, (centres[k % 20] + rng.standard_normal(32) * 0.11).tolist(), int(k % 2)) for k in range(400)]
    rows += [(500, rows[0][1], 0), (501, rows[0][1], None), (502, None, 0), (503, [0.0] * 32, 0), (504, [float("nan")] * 32, 0),
             (505, [None] * 32, 0), (506, [1.0, 2.0], 0), (507, [2.0, 4.0], 0), (508, [], 0)]
    got = {r["id"]: r["n_links"] for r in lattice.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    ok = [r for r in rows if r[0] <= 500]
    x = np.array([r[1] for r in ok])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in ok])
    links = ((x @ x.T >= 0.98) & (label[:, None] == label)).sum(axis=1) - 1
    expected = {r[0]: int(n) for r, n in zip(ok, links)} | {k: 0 for k in range(501, 506)} | {506: 1, 507: 1, 508: 0}
    assert sum(expected.values()) > 100
    assert sum(min(got[k], n) for k, n in expected.items()) >= 0.99 * sum(expected.values())
    assert all(got[k] <= n for k, n in expected.items())
