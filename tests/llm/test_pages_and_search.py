import itertools
import datetime as dt
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlog.llm import html_text, licenses, pseudonyms, url_rules, vector_search
from playlog.sources.storage import new_work_dir


def test_main_text_leaves_out_page_furniture(spark):
    # Made-up pages; the last has no telling tags and is judged by what the others teach.
    page = ("<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
            "<{0}><h1>Title {1}</h1><p>First &amp; long sentence of the page number {1}, with many words.<br>More<b>over</b>.\n"
            "<p>Second  paragraph of it, also with many words in it.<div class=comments><p>Nice one!</p></div></{0}>"
            "<div class='sidebar'><a href=/x>Other page</a></div><script>var t='</p>';</script><footer>&copy; me</footer>")
    htmls = [page.format("article", i) for i in range(50)] + [page.format("div", 50), None, "", "<p>", "plain words"]
    pages = spark.createDataFrame([(i, h) for i, h in enumerate(htmls)], "page_id long, html string")
    model = html_text.fit_pages(pages)
    texts = {r.page_id: r.text for r in pages.select("page_id", html_text.main_text(pages, F.col("html"), model).alias("text")).collect()}
    for i in (0, 49, 50):
        assert texts[i] == (f"Title {i} First & long sentence of the page number {i}, with many words. Moreover. "
                            "Second paragraph of it, also with many words in it.")
    assert texts[51] == texts[52] == texts[53] == ""


def test_marginals_match_all_assignments():
    blocks = [html_text.Block("html", -1), html_text.Block("div", 0, characters=9), html_text.Block("p", 1, characters=80),
              html_text.Block("p", 1, characters=3), html_text.Block("nav", 0)]
    counts = {("all", 0): 9.0, ("all", 1): 7.0, ("tag p", 1): 6.0, ("tag nav", 0): 5.0, (">0", 0): 8.0, (">0", 1): 2.0, (">1", 1): 9.0, (">0", 2): 3.0, ("tag p", 2): 1.0, ("all", 2): 4.0}
    model = html_text.PageModel(counts)
    weights = {}
    for states in np.ndindex(*[3] * 5):
        weight = float(states[0] == 0)
        for b, s in zip(blocks[1:], states[1:]):
            weight *= model.step[states[b.parent]][s] * np.prod([model.fits[f][s] for f in html_text.features(b) if f in model.fits])
        weights[states] = weight
    expected = [sum(w for s, w in weights.items() if s[i] == 1) / sum(weights.values()) for i in range(5)]
    assert model.marginals(blocks) == pytest.approx(expected)


def test_url_parts_and_rules(spark):
    cases = {
        "https://WWW.Example.NET/en/1?x#y": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.net/de/": ("a.net", "/de/", "net/", "block"),
        "http://notexample.com/de/2": ("notexample.com", "/de/2", None, "allow"),
        "http://b.example.com/de/2": ("b.example.com", "/de/2", "example.com/de/", "block"),
        "x://y.org?q=://z.net/": ("y.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = [(i, u, "x") for i, u in enumerate(cases)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, host string")
    got = url_rules.judge(pages, min_support=1.0, min_confidence=1.0).collect()
    assert len(got) == len(cases) + 1
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == dict(enumerate(cases.values()))
    assert url_rules.judge(pages.limit(0)).count() == 0


def test_mined_rules_judge_other_urls(spark):
    urls = [f"http://h{i}.net/spam/{i}" for i in range(20)] + [f"http://h{i}.org/fr/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://new.com/spam/7", "http://new.com/fr/7"])), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(pages).collect()}
    assert got[40] == (None, "block") and got[41] == (None, "allow")


def test_mined_verdicts_match_all_token_combinations(spark):
    rng = np.random.default_rng(5)
    hosts = ["a.net", "b.example.com", "c.org", "d.shop.io", "e.io"]
    urls = [
        f"http://{rng.choice(hosts)}/{rng.choice(['de', 'fr', 'en'])}/?" + "&".join(f"{k}=1" for k in ("x", "y", "z")[: rng.integers(4)])
        for _ in range(300)
    ]
    # The last URLs have only some of the tokens that always occur together elsewhere.
    urls += ["http://q.io/?y=1", "http://net/", "http://a.io/x", "https://example.com/fr/?x=1&z=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    host, path = url_rules.host_of(pages.url), url_rules.path_of(pages.url)
    tokens = {r[0]: frozenset(r[1]) for r in pages.select("page_id", url_rules.url_tokens(pages.url, host, path)).collect()}
    got = {r.page_id: r for r in url_rules.judge(pages).collect()}
    decided = [(tokens[i], r.verdict) for i, r in got.items() if r.rule]

    def expected(held):
        fitting = []
        for size in range(1, len(held) + 1):
            for chosen in itertools.combinations(sorted(held), size):
                verdicts = [v for t, v in decided if t.issuperset(chosen)]
                for v in set(verdicts):
                    n = verdicts.count(v)
                    if n >= 0.01 * len(decided) and n / len(verdicts) >= 0.8:
                        fitting.append((n / len(verdicts), n, size, chosen, v))
        return max(fitting)[-1] if fitting else "allow"

    open_ids = [i for i, r in got.items() if not r.rule]
    by_tokens = {t: expected(t) for t in {tokens[i] for i in open_ids}}
    assert {"allow", "block"} == set(by_tokens.values())
    assert {i: got[i].verdict for i in open_ids} == {i: by_tokens[tokens[i]] for i in open_ids}


def test_many_shared_query_keys_mine_as_one(spark):
    query = "&".join(f"k{i}=1" for i in range(40))
    urls = [f"http://h{i}.net/spam/?{query}" for i in range(500)] + [f"http://h{i}.org/fr/?{query}" for i in range(500)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://new.com/spam/?k3=1"])), "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge(pages).collect()}[1000] == "block"


def test_licenses_in_texts(spark):
    mit = next(t for n, t in licenses.TEMPLATES if n == "MIT" and len(t) > 100)
    texts = ["x " * 5000 + "// " + mit.replace(" software", "\n// program") + " y" * 50, "Released under the MIT License.",
             "the mit", None, "", "software " * 3000, "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in docs.select(licenses.find_licenses(F.col("text"))).collect()]
    assert [[f.license for f in fs] for fs in found][:6] == [["MIT"], ["MIT"], [], [], [], []]
    assert found[0][0].first_word == 5000 and 0.8 <= found[0][0].dice < 1 == found[1][0].dice
    assert (found[6][0].license, found[6][0].first_word) == ("CC-BY-NC-4.0", 0)


def test_related_licenses_are_told_apart():
    gnu = """This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1}General
        Public License as published by the Free Software Foundation, either version {2} of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful"""
    notices = {
        gnu.format(";", "", "2"): ["GPL-2.0"],
        gnu.format(":", "", "3"): ["GPL-3.0"],
        gnu.format(";", "Lesser ", "2.1").replace("program", "library"): ["LGPL-2.1"],
        gnu.format(":", "Affero ", "3"): ["AGPL-3.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Photo licensed under CC BY-ND 4.0. All else": ["CC-BY-ND-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "Released under the BSD License.": ["BSD"],
        "Licensed under the GNU General Public License.": ["GPL"],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "Licensed under the MIT License. Images are licensed under CC BY 4.0.": ["CC-BY-4.0", "MIT"],
        "Licensed under the house rules, version 2, by the public library.": [],
    }
    scan = licenses.Templates(licenses.TEMPLATES, licenses.MIN_DICE).scan
    assert {text: [f[0] for f in scan(text)] for text in notices} == notices
    own = {text: (name, [f[0] for f in scan(text)]) for name, text in licenses.TEMPLATES}
    assert all(found == [name] for name, found in own.values()), [v for v in own.items() if v[1][1] != [v[1][0]]]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 24))
    x[100:400] = x[100]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1.0] * 3]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0, 10).collect()
    assert {r.query_id for r in got} == set(range(0, 600, 20)) and len(got) == 300
    hits = 0
    for query in range(0, 600, 20):
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        scores = (x * x[query]).sum(axis=1)
        best = sorted((i for i in range(600) if i != query), key=lambda i: (-scores[i], i))[:10]
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(r.score == scores[r.vec_id] for r in own)
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        hits += len(set(best) & {r.vec_id for r in own})
    assert hits >= 0.9 * 300
    few = spark.createDataFrame(rows[:3], "vec_id long, vector array<double>")
    assert vector_search.nearest(few, F.col("vec_id") == 0).count() == 2
    assert vector_search.nearest(few.limit(0), F.lit(True)).count() == 0


def test_permutation_is_one_to_one(spark):
    digits = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("d"))
    new = {r[0] for r in digits.select(pseudonyms.permute_digits(F.col("d"), "key", "t")).collect()}
    assert new == {f"{i:04d}" for i in range(10_000)}
    days = spark.range(73_049).select(pseudonyms.permute(F.col("id"), pseudonyms.DAYS, "key", "t").alias("n"))
    assert days.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first() == (73_049, 0, 73_048)


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    values = ["4111 1111 1111 1111", "+1 (212) 555-0123", "10.20.30.40", "2024-02-29", "31.12.1999", "ann.b@mail.example.org"]
    stay = ["4111 1111 1111 1112", "300.20.30.40", "2023-02-29", "12345", "version 1.2.3"]
    texts = [f"{v}, said {v}." for v in values + stay] + [None, "", " ".join(values)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    new = [r[0] for r in docs.select(pseudonyms.pseudonymise(F.col("text"), "key")).collect()]
    for value, text in zip(values, new):
        first, second = text.removesuffix(".").split(", said ")
        assert first == second != value and first in new[-1]
        if "@" not in value:
            assert "".join("0" if c.isdigit() else c for c in value) == "".join("0" if c.isdigit() else c for c in first) or value == "10.20.30.40"
    assert new[len(values):-1] == texts[len(values):-1]
    dt.date.fromisoformat(new[3][:10])
    card = [int(c) for c in new[0].split(",")[0] if c.isdigit()]
    assert sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(card))) % 10 == 0


def test_numbers_beside_personal_data_do_not_hide_it(spark):
    # Made-up personal data.
    cards = ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005", "41 11 11 11 11 11 11 11"]
    phones = ["+49 30 12345678", "+1 212 555 0123"]
    values = [*cards, *phones, "10.20.30.40", "2024-02-29", "31.12.1999"]
    around = [("", ""), ("order 7 ", ""), ("", " 12/27"), ("", " 123456"), ("1234 ", " 123"), ("", " 01.02.2024"), ("31.12.1999 ", " 10.20.30.40")]
    around += [("", f" {other}") for other in (cards[0], cards[1], phones[0])]
    rows = [(v, a, b) for v in values for a, b in around if v != cards[3] or not a + b]
    docs = spark.createDataFrame([(a + v + b,) for v, a, b in rows], "text string")
    new = [r[0] for r in docs.select(pseudonyms.pseudonymise(F.col("text"), "key")).collect()]
    alone = {v: text for (v, a, b), text in zip(rows, new) if not a + b}
    for (value, before, after), text in zip(rows, new):
        assert value not in text and alone[value] != value, (before, value, after, text)
        for other in {*values, "01.02.2024"} & {before.strip(), after.strip()}:
            assert other not in text, (before, value, after, text)
        if value not in phones[:1] or after != " 123":
            assert alone[value] in text, (before, value, after, text)


def test_dates_in_all_forms(spark):
    # Made-up dates of one person; each line is the same day in several forms.
    values = ["1985-07-14", "1985-7-14", "1985/07/14", "14.07.1985", "14.7.1985", "14/7/1985", "7/14/1985", "07-14-1985", "14-07-1985"]
    docs = spark.createDataFrame([(f"born {v}T10:00, {v}.",) for v in [*values, "7/4/1985", "5.3.1985", "31.2.1985"]], "text string")
    new = [r[0] for r in docs.select(pseudonyms.pseudonymise(F.col("text"), "key")).collect()]
    first = dt.date.fromisoformat(new[0][5:15])
    y, m, d = first.year, first.month, first.day
    days = [f"{y}-{m:02}-{d:02}", f"{y}-{m}-{d}", f"{y}/{m:02}/{d:02}", f"{d:02}.{m:02}.{y}", f"{d}.{m}.{y}", f"{d}/{m}/{y}", f"{m}/{d}/{y}", f"{m:02}-{d:02}-{y}", f"{d:02}-{m:02}-{y}"]
    assert first != dt.date(1985, 7, 14) and new[: len(days)] == [f"born {v}T10:00, {v}." for v in days]
    assert "7/4/1985" not in new[-3] and "5.3.1985" not in new[-2] and new[-1] == "born 31.2.1985T10:00, 31.2.1985."


@pytest.mark.parametrize("part", ["<b>x", "<b><div>", "<td><li>", "<h1><p>y", "<i></b>"])
def test_unclosed_tags_don_t_slow_the_parser(part):
    start = time.perf_counter()
    html_text.PageParser("<b>" * 50_000 + "<div>" + part * 50_000)
    assert time.perf_counter() - start < 20


def test_social_security_numbers_keep_their_form(spark):
    # Made-up numbers.
    docs = spark.createDataFrame([("a 123-45-6789, 123-45-6789 4111 1111 1111 1111",), ("000-12-3456 1234-45-6789",)], "text string")
    first, second = (r[0] for r in docs.select(pseudonyms.pseudonymise(F.col("text"), "key")).collect())
    found = re.fullmatch(r"a (\d{3}-\d\d-\d{4}), (\d{3}-\d\d-\d{4}) \d{4} \d{4} \d{4} \d{4}", first)
    assert found[1] == found[2] != "123-45-6789" and "4111 1111" not in first
    assert second == "000-12-3456 1234-45-6789"


def test_no_text_makes_pseudonyms_slow(spark):
    # Made-up texts that look like the start of a mail address, a number, a date or a phone number all the way through.
    size = 2_000_000
    texts = ["x@a" + ".b" * size, "a." * size, "a" * size, "7" * size, "1234 " * (size // 20), "12 " * (size // 20), "1.1." * (size // 4), "+4 " * (size // 3)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(8)
    start = time.perf_counter()
    new = docs.select(F.length(pseudonyms.pseudonymise(F.col("text"), "key")).alias("n")).collect()
    assert time.perf_counter() - start < 60
    assert sorted(r.n for r in new)[0] == 1 + 16 + len("@mail.invalid")


def test_pipeline_over_odd_rows(spark, odd):
    rows = corpus_pipeline.run(spark, odd)
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "toxicity"
    assert rows.count() > 0 and rows.where("NOT exact").count() == 0


def test_each_stage_drops_its_own_documents_only(spark):
    # Made-up documents: the marked word stands for insults.
    words = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ("alo", "eru", "ino", "osa", "uti")]
    rng = np.random.default_rng(5)
    text = lambda n=60: " ".join(rng.choice(words, n))
    docs = {i: text() for i in range(400)}
    toxic = set(range(0, 400, 4))
    docs |= {i: f"{docs[i]} vilething vilething" for i in toxic}
    docs |= {500: docs[1], 501: docs[2].upper(), 502: text() + " vilething vilething", 503: text() + " card 4111 1111 1111 1111."}
    item = text(20)
    docs[504] = f"{text(20)} {item} {text(20)}"
    folder = new_work_dir(spark, "test_pipeline")
    tables = {
        "documents": (list(docs.items()), "doc_id long, text string"),
        "labels": ([(i, int(i in toxic)) for i in range(400)], "doc_id long, toxic int"),
        "benchmark": ([("b1", item)], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    kept, ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, folder)
        kept.write.parquet(f"{folder}/stage-{len(ids)}")
        kept = spark.read.parquet(f"{folder}/stage-{len(ids)}")
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
    assert set(docs) - ids[0] == toxic | {502}
    assert ids[0] - ids[1] == {500, 501}
    assert ids[1] - ids[2] == {504} and ids[2] == ids[3] == ids[4]
    replaced = spark.read.parquet(f"{folder}/stage-3").where("doc_id IN (3, 503)").orderBy("doc_id").collect()
    assert replaced[0].text == docs[3] and replaced[1].text[:-20] == docs[503][:-20] and "4111 1111" not in replaced[1].text
