from pyspark.sql import functions as F

from lendwatch.llm.templates import extract_main_text
from lendwatch.llm.urls import domain_of, host_reputation, judge_urls
from tests.llm.conftest import prose


def page(i, body):
    links = "".join(f"<li><a href=/{k}>{prose(k, 2)}</a></li>" for k in range(i % 3 + 2))
    return (
        f"<!DOCTYPE html><html><head><title>{prose(i, 3)}</title><style>p > a {{}}</style></head><body><ul class='top'>{links}</ul>"
        f"<div>We use &eacute;clairs on this site</div><div class='x1'>{body}</div><div class='post-comments'><p>{prose(i + 50, 9)}</p></div>"
        f"<script>var a = '</p><p>no';</script><div id=footer>{prose(i, 4)}</div></body></html>"
    )


def test_template_without_article_tags(spark):
    """Pages made up for the test: link list, constant notice, comments and footer around the text."""
    texts = {i: (prose(i, 20), prose(i + 900, 30)) for i in range(12)}
    rows = [(i, f"http://a.example/{i}", page(i, f"<h2>{a[:9]}&amp;<b>{a[9:]}</b></h2>\n<p>{b}<br>x&nbsp; y")) for i, (a, b) in texts.items()]
    rows += [(50, None, None), (51, "http://b.example", ""), (52, "no url", "just &lt;text&gt; <p"), rows[0]]
    found, name = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as main_text"))
    got = [(r["page_id"], r[name]) for r in found.collect()]
    assert len(got) == len(rows)
    for i, (a, b) in texts.items():
        assert (i, f"{a[:9]}&{a[9:]} {b} x y") in got
    assert {(50, ""), (51, ""), (52, "just <text>")} <= set(got)


def test_article_tags_win(spark):
    html = "<nav><a>m</a></nav><aside>side</aside><article><header><h1>Head</h1></header><p>One <i>t</i>wo<form>f</form><div class=share>s</div></article><p>rest"
    found, name = extract_main_text(spark.createDataFrame([(1, "http://a.b/c", html)], "page_id long, url string, html string"))
    assert found.first()[name] == "Head One two"


def main_texts(spark, rows):
    found, name = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return {r["page_id"]: r[name] for r in found.collect()}


def test_host_with_and_without_article_tags(spark):
    """Pages made up for the test; each second one names its article, and all carry a notice around or inside it."""
    texts = {i: f"{prose(i, 25)} {prose(i + 300, 25)}" for i in range(20)}
    notice = "<div class=hint>Read our terms before you go on</div>"

    def body(i):
        return f"<article><h1>Title {i}</h1>{notice}<p>{texts[i]}</p></article>" if i % 2 else f"{notice}<div><h1>Title {i}</h1><p>{texts[i]}</p></div>"

    rows = [(i, f"http://mixed.example/{i}", f"<html><body><ul><li><a href=/>Home {i}</a></ul>{body(i)}</body></html>") for i in texts]
    want = {i: f"Title {i} {' '.join(t.split())}" for i, t in texts.items()}
    for copies in (1, 2):
        got = main_texts(spark, rows * copies)
        assert {i: t for i, t in got.items() if i % 2 == 0} == {i: t for i, t in want.items() if i % 2 == 0}
        assert all(want[i].removeprefix(f"Title {i} ") in got[i] for i in texts)


def test_notice_inside_every_article(spark):
    """Pages made up for the test."""
    page = "<article><h1>Same title</h1><div class=hint>Read our terms</div><p>{}</p></article>"
    rows = [(i, "http://a.example/", page.format(prose(i, 20))) for i in range(8)]
    assert main_texts(spark, rows) == {i: f"Same title {prose(i, 20)}" for i in range(8)}
    copies = [(i, "http://b.example/", page.format("one text")) for i in range(8)]
    assert set(main_texts(spark, copies).values()) == {"Same title Read our terms one text"}


def test_short_named_element_does_not_hide_the_text(spark):
    html = f"<div class=entry>Skip</div><section><p>{prose(4, 40)}</p></section>"
    assert main_texts(spark, [(1, "http://a.example/", html)]) == {1: prose(4, 40)}


def test_no_pages(spark):
    assert main_texts(spark, []) == {}


def test_reputation_shrinks(spark):
    outcomes = [("a.bad.com", 0)] * 60 + [("b.bad.com", 0)] * 2 + [("x.good.com", 1)] * 60 + [("y.good.com", 0)] + [("z.org", None)]
    hosts = [(h,) for h in ("a.bad.com", "b.bad.com", "c.bad.com", "x.good.com", "y.good.com", "z.org", "")]
    rows = host_reputation(spark.createDataFrame(hosts, "host string"), spark.createDataFrame(outcomes, "host string, good int")).collect()
    share = {r["host"]: r["good_share"] for r in rows}
    assert share["a.bad.com"] < 0.1 and share["b.bad.com"] < 0.3 and share["c.bad.com"] < 0.3
    assert share["x.good.com"] > 0.9 and share["y.good.com"] > 0.3 and 0.2 < share["z.org"] < 0.8


def test_registered_domains(spark):
    want = {"www.bad.com.sg": "bad.com.sg", "a.b.co.uk": "b.co.uk", "x.y.example.org": "example.org", "co.uk": "co.uk", "a.co": "a.co", "": ""}
    rows = spark.createDataFrame([(h,) for h in want], "host string").select("host", domain_of(F.col("host")).alias("domain")).collect()
    assert {r["host"]: r["domain"] for r in rows} == want


def test_no_urls(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "host string, good int"), {}).count() == 0


def test_rules_and_odd_urls(spark):
    urls = ["http://A.Example.org/es/1?q", "https://example.org/en/12", "https://notexample.org/en/12#x", "x://example.org", None, "none", "http://k.com?://x/fr/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow"}
    found = judge_urls(pages, spark.createDataFrame([], "host string, good int"), rules).orderBy("page_id").collect()
    assert [r["rule"] for r in found] == ["example.org/es/", "example.org/en/1", "org/", None, None, None, None]
    assert [r["verdict"] for r in found] == ["block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert [(r["host"], r["path"]) for r in found][::3] == [("a.example.org", "/es/1"), ("example.org", ""), ("k.com", "")]
