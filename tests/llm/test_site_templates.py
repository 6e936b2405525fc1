import pytest

from reelcast.llm import jobs, site_templates
from reelcast.llm.site_templates import main_text

# All pages here are made up for the tests.


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<article><h1>Title</h1><p><b>One<br>two  \n three<p>Four&nbsp;five</article><footer>end</footer>", "Title\nOne two three\nFour five"),
    ("<body><nav>menu</nav><div class='site-header'>top</div><main><p>Body</p><aside>see also</aside></main>", "Body"),
    ("<article><p>Keep</p><div class=\"comments\"><article><p>Reader says</p></article></div></article>", "Keep"),
    ("<article><p>Keep</p><section id=comments><p>Reader says</p></section><form>mail <input></form></article>", "Keep"),
    ("<div class='has-sidebar'><article><p>Inside</p></article></div><div class=cookie-notice>ok?</div>", "Inside"),
    ("<script>var a='</p><article>no';</script><article>a<!-- <p>no --> b<style>p{}</style></article>", "a b"),
    ("<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>x<li>y</ul></article>", "a\nb\nc\nx\ny"),
    ("<article><p title='a > b'>x &lt; y</p></div></b><p>un<i>clo</i>sed", "x < y\nunclosed"),
    ("<article><header><h1>Head</h1></header><p>Text</p><footer>by me</footer></article>", "Head\nText"),
    ("<p>no article</p><div role='navigation'>skip</div><p hidden>gone</p>", "no article"),
    ("<!-- never ends <p>x</p>", ""), ("<p>tail<", "tail<"), ("<article>" + "<div>" * 3000 + "deep", "deep")])
def test_main_text(page, text):
    assert main_text(page) == text


PROSE = "<h1>Head</h1><p>One long sentence of the article.</p><p>Another long sentence of it.</p>"
PLAIN = "Head\nOne long sentence of the article.\nAnother long sentence of it."


@pytest.mark.parametrize("page, text", [
    (f"<body><form action=/><nav>menu</nav>{PROSE}<input></form></body>", PLAIN),
    (f"<nav>menu</nav><div class='elementor-widget'>{PROSE}</div>", PLAIN),
    (f"<header>top</header><div class='content right-sidebar'>{PROSE}</div><div class=sidebar>more</div>", PLAIN),
    (f"<article>{PROSE}<p class='share-price'>Up by two.</p><p class='share-buttons'>Send</p></article>", PLAIN + "\nUp by two."),
    (f"<div>{PROSE}</div><article><p>A teaser.</p></article>", PLAIN + "\nA teaser."),
    (f"<article>{PROSE}</article><div class=comments>{'<p>A reader says much.</p>' * 30}</div>", PLAIN),
    (f"<article><p>Short.</p></article><div class='cookie-notice'>{'We keep small files. ' * 30}</div>", "Short.")])
def test_the_main_part_stays_whatever_it_is_called(page, text):
    assert main_text(page) == text


def site(i, words="word"):
    menu = "<div><ul><li>Home</li><li>News</li></ul></div><div><p>We keep small files on your machine.</p></div>"
    prose = " ".join(f"{words}{i}x{j}" for j in range(20))
    return f"<body>{menu}<div><p>{prose}</p><p>Read on.</p></div><div><span>Terms</span></div></body>", f"{prose}\nRead on."


def test_what_a_site_repeats_goes_and_copies_stay(spark):
    rows = [(i, f"http://a.example/{i}", site(i)[0]) for i in range(20)]
    rows += [(100 + i, "https://B.example:80/same", site(7)[0]) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in site_templates.extract(pages).collect()}
    for i in range(20):
        assert "Terms" not in found[i] and "Home" not in found[i] and "small files" not in found[i]
        assert site(i)[1].split("\n")[0] in found[i]
        assert "Terms" in found[100 + i] and site(7)[1].split("\n")[0] in found[100 + i]


def test_a_passage_that_many_articles_quote_stays(spark):
    rows = [(i, "http://a.example/", f"<article><p>own {i} text of some length</p><p>Quoted.</p><div>Share</div></article>")
            for i in range(30)]
    found = site_templates.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["text"] for r in found.collect()} == {f"own {i} text of some length\nQuoted." for i in range(30)}


def texts_of(spark, pages):
    rows = [(i, "http://a.example/", page) for i, page in enumerate(pages)]
    found = site_templates.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_recurring_lists_and_boxes_in_the_main_part_go(spark):
    menu = "<div><ul><li>Home</li><li>News</li></ul></div><div><p>We keep small files.</p></div>"
    own = "<p>own {0} text that is longer than the notice <b>by far</b></p><p>Quoted.</p><ul><li>Salt</li><li>item {0}</li></ul>"
    found = texts_of(spark, [f"<main>{menu}{own.format(i)}</main>" for i in range(30)])
    assert found == [f"own {i} text that is longer than the notice by far\nQuoted.\nSalt\nitem {i}" for i in range(30)]


def test_a_section_menu_goes_however_large_the_site(spark):
    found = texts_of(spark, [f"<body>{'<div>Section menu</div>' if i < 55 else ''}<p>own {i} text of some length</p></body>" for i in range(700)])
    assert found == [f"own {i} text of some length" for i in range(700)]


def test_every_page_has_a_row(spark, small_folder):
    rows = jobs.page_texts(spark, small_folder).collect()
    assert len(rows) == spark.read.parquet(f"{small_folder}/pages.parquet").count()
    assert all(r["n_chars"] == len(r["text"]) > 0 and "<" not in r["text"][:1] for r in rows)


def test_odd_rows_and_empty_table(spark):
    rows = [(None, None, None, "t"), (1, "", "", "t"), (1, "no url", "<p>a", "t"), (1, "no url", "<p>a", "t"), (2, None, "é" * 200_000, "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(len(r["text"]) for r in site_templates.extract(pages).collect()) == [0, 0, 1, 1, 200_000]
    assert site_templates.extract(pages.where("false")).count() == 0
