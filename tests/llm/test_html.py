"""Tests for wrapper inference and article extraction on synthetic sites with known article text."""

from functools import reduce
from random import Random

import pytest

from stallbook.llm.html.article import ArticleFinder
from stallbook.llm.html.extraction import extract_articles, infer_wrappers
from stallbook.llm.html.tokens import END, TextBlock, StartTag, tokenize_html
from stallbook.llm.html.wrappers import (
    MAX_GROUPS,
    as_wrapper,
    dumps,
    generalise,
    loads,
    parse_page,
)
from stallbook.llm.tables import PAGES
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_prose, with_conflicting_columns

LEGAL_BOILERPLATE = (
    "By reading this site you agree to everything that its owners may ever think of. "
    * 30
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>
        <p>By {short}</p></header>{body}<footer>{short}</footer><section>{comment_articles}</section></article></main>
        <aside><p>{aside}</p></aside><form><label>{short}</label><button>Go</button></form><footer>{short}</footer>""",
    "named boxes": """<div id="topNav">{menu}</div><div class="page has-sidebar"><div class="post"><h1>{title}</h1>
        <div class="share-bar">{short}</div>{first}<div class="ad slot-2">{short}</div>{rest}</div>
        <div id="comments">{comments}</div><div class="sidebar"><p>{aside}</div></div><div hidden>{aside}</div>""",
    "anonymous boxes": """<div>{menu}</div>{sometimes}<div><div><h1>{title}</h1>{body}<p>Tell your friends!</p>
        <ul><li>{menu}</ul></div><div><p>{short}</p></div><div>{comments}</div></div><div><p>{legal}</p></div>""",
    "meaningless names": """<div class="qa"><h1>Site</h1>{menu}</div><div class="zu"><h1>{title}</h1></div>
        <div class="kx">{body}</div><div class="vv">{comments}</div><div class="pe">{legal}</div>""",
    "a table": """<table><tr><td>{menu}<td><h1>{title}</h1>{lines}<td>{short}<tr><td>{legal}</table>""",
    "boxes for paragraphs": """<div>{menu}</div><div><h1>{title}</h1>{boxes}</div><div>{short}</div>""",
    "sections": """<div>{menu}</div><div><h1>{title}</h1>{sections}</div><div>{comments}</div>""",
    "split by an advert": """<div class="w"><h1>{title}</h1><div class="t">{first}</div><div class="x">{menu}</div>
        <div class="t">{rest}</div></div><div class="y">{short}</div>""",
    "comments in the article": """<div>{menu}</div><article><h1>{title}</h1>{body}<div>{comments}</div></article>""",
    "all in a form": """<form><div class="menu">{menu}</div><div><h1>{title}</h1>{body}</div><p>{legal}</p></form>""",
    "a lesser title": """<div class="q"><h1>Site</h1></div><div><h2>{title}</h2><div class="t">{body}</div></div>""",
    "a lesser title in a header": """<nav>{menu}</nav><article><header><h2>{title}</h2>{short}</header>{body}""",
    "no main title, in a form": """<form><div class="t"><h2>{title}</h2>{body}{long}</div></form><p>Imprint</p>""",
    "a frame named like furniture": """<div class="frame sidebar-left"><div class="t"><h2>{title}</h2>{body}{long}</div>
        <div class="sidebar"><p>{aside}</p></div></div><div>Imprint</div>""",
    "a series of boxes": """<div>{menu}</div><div class="w"><h1>{title}</h1>{series}</div><div>{comments}</div>""",
    "a lead of its own": """<div class="w"><h1>{title}</h1><div class="u">{body}</div><div class="ad">{short}</div>
        <div class="t">{long}</div><div class="y"><p>{short}</p></div></div>""",
    "a fixed caption": """<div class="t"><h1>{title}</h1>{body}</div>
        <div class="y"><h3>Your views</h3><p>{aside} {aside} {aside}<p>{aside} {aside} {aside} {aside} {aside}</div>""",
    "headed comments": """<main><h1>{title}</h1>{body}<section><h2>3 Kommentare</h2><ol><li>{aside}</ol></section>""",
    "a linked heading": """<nav>{menu}</nav><article><h2><a href="#top">{title}</a></h2>{body}</article>""",
}


def generate_page(rng, layout):
    """Generate a page with the given layout and return its HTML and expected article text."""

    def generate_line(min_words, max_words):
        return " ".join(generate_prose(rng, rng.randint(min_words, max_words)).split())

    def render_each(template, texts):
        return "".join(template.format(text) for text in texts)

    title = generate_line(3, 8)
    paragraphs = [generate_line(5, 70) for _ in range(rng.randint(2, 9))]
    comments = [generate_line(5, 40) for _ in range(rng.randrange(7))]
    long_paragraphs = (
        [generate_line(150, 250) for _ in range(2)]
        if "{long}" in LAYOUTS[layout]
        else []
    )
    html = LAYOUTS[layout].format(
        title=title,
        body=render_each("<p>{}", paragraphs) + "</p>",
        first=render_each("<p>{}</p>", paragraphs[:1]),
        rest=render_each("<p>{}</p>", paragraphs[1:]),
        lines=render_each("{}<br><br>", paragraphs),
        boxes=render_each("<div>{}</div>", paragraphs),
        sections=render_each("<section><p>{}</p></section>", paragraphs),
        series=render_each(
            '<div class="s"><div class="t"><p>{}</p></div></div>', paragraphs
        ),
        long=render_each("<p>{}</p>", long_paragraphs),
        menu=render_each('<a href="/x">{}</a> ', generate_line(3, 30).split()),
        comments=render_each("<div><div>A reader</div><p>{}</p></div>", comments),
        comment_articles=render_each("<article><p>{}</p></article>", comments),
        sometimes=rng.choice(["", f"<div>{generate_line(4, 9)}</div>"]),
        short=generate_line(2, 9),
        aside=generate_line(90, 200),
        legal=LEGAL_BOILERPLATE,
    )
    article = "\n".join([title, *paragraphs, *long_paragraphs])
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{html}",
        article,
    )


def induce_wrapper(*pages):
    return reduce(
        generalise,
        (
            loads(dumps(as_wrapper(parse_page(tokenize_html(html))[0])))
            for html in pages
        ),
    )


def extract_article_text(html, wrapper=None):
    page, blocks = parse_page(tokenize_html(html))
    return ArticleFinder(wrapper or page).text(page, blocks)


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (
            ["<h1>Site</h1><div>a</div>", "<h1>Site</h1><div>b</div>"],
            "<h1>#literal</h1> <div>#slot</div>",
        ),
        (
            ["<h1>a</h1><div>b</div>", "<div>c</div>"],
            "<h1>#slot</h1>? <div>#slot</div>",
        ),
        (
            ["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"],
            "(<div>#slot</div>)+",
        ),
        (
            ["<h1>a</h1><div>b</div>", "<h1>c</h1><div>d</div>" * 3],
            "(<h1>#slot</h1> <div>#slot</div>)+",
        ),
        (["<ul><li>a<li>b</ul>", "<ul></ul>"], "<ul>(<li>#slot</li>?)+</ul>"),
        (
            ['<div class="post-17 x">a</div>', '<div class="post-4">b</div>'],
            "<div.post>#slot</div>",
        ),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repetitions(pages, expression):
    assert (
        str(induce_wrapper(*pages))
        == str(induce_wrapper(*reversed(pages)))
        == expression
    )


@pytest.mark.parametrize("n_pages", [4, 40])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_articles_from_training_and_held_out_pages(layout, n_pages):
    rng = Random(f"{layout} {n_pages}")
    training_pages, held_out_pages = (
        dict(generate_page(rng, layout) for _ in range(n_pages)) for _ in range(2)
    )
    wrapper = induce_wrapper(*training_pages)
    for html, article in (training_pages | held_out_pages).items():
        assert extract_article_text(html, wrapper) == article


@pytest.mark.parametrize("n_pages", [1, 30])
@pytest.mark.parametrize(
    "outer", ["<article>{}</article>", '<div class="k">{}</div>', "<div>{}</div>", "{}"]
)
def test_preserves_all_text_in_randomly_structured_articles(outer, n_pages):
    rng = Random(n_pages)
    fragments = [
        *["<p>{}</p>"] * 4,
        "<p><em>{}</em></p>",
        "<h2>{}</h2>",
        "<ul><li>{}</li><li>{}<ol><li>{}</ol></ul>",
        "<blockquote><p>{}</p></blockquote>",
        "<pre>{}</pre>",
        "<table><tr><th>{}<th>{}<tr><td>{}<td>{}</table>",
        '<figure><img src="x"><figcaption>{}</figcaption></figure>',
        "<div><p>{}</p></div>",
        "<section><h3>{}</h3><p>{}</p><p>{}</p></section>",
        "{}<br>",
    ]
    pages = {}
    for _ in range(30):
        body = "<h1>{}</h1><p>{}</p>" + "".join(
            rng.choices(fragments, k=rng.randrange(25))
        )
        texts = [
            " ".join(generate_prose(rng, rng.randint(2, 40)).split())
            for _ in range(body.count("{}"))
        ]
        pages[
            f"<nav>Home</nav>{outer.format(body).format(*texts)}<footer>Imprint</footer>"
        ] = "\n".join(texts)
    wrapper = induce_wrapper(*pages) if n_pages > 1 else None
    assert [extract_article_text(html, wrapper) for html in pages] == list(
        pages.values()
    )


def filled(rng, template):
    """Fill each placeholder with random text and return the HTML and the newline-joined texts."""
    texts = [
        " ".join(generate_prose(rng, rng.randint(5, 30)).split())
        for _ in range(template.count("{}"))
    ]
    return template.format(*texts), "\n".join(texts)


@pytest.mark.parametrize("n_pages", [0, 1, 4])
@pytest.mark.parametrize("n_boxes", [5, 23, 24, 500])
@pytest.mark.parametrize(
    "outer", ["{steps}", "<p>{{}}</p><ol><li>{step}<li>{steps}</ol>"]
)
def test_preserves_any_number_of_containers_between_paragraphs(outer, n_boxes, n_pages):
    rng = Random(n_boxes)
    step = '<p>{}</p><div class="code"><div>{}</div><pre>{}</pre></div>'
    body = outer.format(step=step, steps=step * n_boxes + "<p>{}</p>")
    comments = "<div><div>A reader</div><p>Well said</p></div>" * 3
    pages = dict(
        filled(rng, f"<article><h1>{{}}</h1>{body}{comments}</article>")
        for _ in range(5)
    )
    wrapper = induce_wrapper(*list(pages)[:n_pages]) if n_pages else None
    assert [extract_article_text(html, wrapper) for html in pages] == list(
        pages.values()
    )


@pytest.mark.parametrize("n_pages", [0, 4])
@pytest.mark.parametrize(
    "outer", ["<article><h1>{{}}</h1>{}</article>", "<div>{}</div>"]
)
@pytest.mark.parametrize("id_length", [0, 12])
def test_many_containers_without_stable_ids_form_one_article(id_length, outer, n_pages):
    rng = Random(5)

    def wrap_in_div(inner_html):
        return f'<div id="{"".join(rng.choices("jkqwxz", k=id_length))}">{inner_html}</div>'

    fragments = ["<p>{}</p><pre>{}</pre>", "<p>{}</p>"] * 50
    pages = dict(
        filled(rng, outer.format("".join(map(wrap_in_div, fragments))))
        for _ in range(4)
    )
    wrapper = induce_wrapper(*pages) if n_pages else None
    assert [extract_article_text(html, wrapper) for html in pages] == list(
        pages.values()
    )


@pytest.mark.parametrize("n_boxes", [5, 500])
def test_wrapper_retains_all_class_names_that_recur_across_pages(n_boxes):
    rng, pages, all_names = Random(n_boxes), {}, set()
    for page_index in range(60):
        names = [
            "xy"[page_index % 2]
            + "".join(chr(ord("k") + int(digit)) for digit in str(n))
            for n in range(n_boxes)
        ]
        containers = [
            f'<div class="{name}"><p>All about {name}</p></div>' for name in names
        ]
        containers.insert(
            n_boxes // 2, '<div class="story"><h1>{}</h1>' + "<p>{}</p>" * 9 + "</div>"
        )
        pages.update([filled(rng, "<div>Welcome</div>" + "".join(containers))])
        all_names.update(names)
    wrapper = induce_wrapper(*pages)
    assert {term.start.name for term in wrapper.children()} == {"", "story", *all_names}
    assert [extract_article_text(html, wrapper) for html in pages] == list(
        pages.values()
    )


def test_detecting_long_boilerplate_requires_multiple_pages():
    rng = Random(1)
    (html, article), *other_pages = (
        generate_page(rng, "anonymous boxes") for _ in range(3)
    )
    html, *other_pages = (
        page.replace(LEGAL_BOILERPLATE, LEGAL_BOILERPLATE * 9)
        for page in (html, *dict(other_pages))
    )
    assert LEGAL_BOILERPLATE in extract_article_text(html)
    assert extract_article_text(html, induce_wrapper(html, *other_pages)) == article


def test_extracts_section_below_title_despite_constant_heading():
    rng = Random(4)
    layout = "<div><h1>{}</h1><section><h2>Overview</h2><p>{}</p></section></div><div><p>{}</p></div>"
    texts = [
        [" ".join(generate_prose(rng, n_words).split()) for n_words in (3, 200, 60)]
        for _ in range(5)
    ]
    wrapper = induce_wrapper(*(layout.format(*page_texts) for page_texts in texts))
    assert extract_article_text(layout.format(*texts[0]), wrapper) == "\n".join(
        texts[0][:2]
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = [
        f"<div>Advert {i}</div><div><h1>Title</h1><p>{LEGAL_BOILERPLATE}</p></div>"
        for i in range(5)
    ]
    assert (
        extract_article_text(pages[0], induce_wrapper(*pages))
        == f"Title\n{LEGAL_BOILERPLATE.strip()}"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; &#233;&#x1F642; &copy &nosuch; 1 < 2",
            "a &lt; é🙂 © &nosuch; 1 < 2",
        ),
        (
            "<p> a\n\t<b>b</b><i>c</i> <a href='x>y'>d</a>e </p><p> </p><p>f<br>g",
            "a bc de\nf\ng",
        ),
        (
            '<p>a<SCRIPT>t="</p><p>x"</Script >b<!-- <p>y -->c<style>p{}</style><svg/>d',
            "abcd",
        ),
        (
            "<article><h1>a</h2><ul><li>b<li>c</ul><table><tr><td>d<td>e</table></i></div>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            '<p>a<span hidden>x<span>y</span>z</span>b<pre><span class="comment">c</span></pre>',
            "ab\nc",
        ),
        ("<nav><p>a</p></nav><article></article><footer>b</footer>", ""),
        ("<nav><button>a</nav><p>b<button><div>c</div></button>d", "bd"),
        ("plain text", "plain text"),
        ('<p>cut off <a href="', "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep nesting"),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_article_text(html) == text


@pytest.mark.parametrize("depth", [5, 98, 150, 5000])
@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>a</h1><p>The story</p>{unclosed}<p>c</article>{furniture}",
        "<article><h1>a</h1><p>The story</p>{unclosed}{furniture}<p>c</article>",
        "{unclosed}<article><header><h1>a</h1>x</header><p>The story<p>c<article><p>x</article></article>{furniture}",
    ],
)
def test_closes_elements_and_excludes_boilerplate_at_any_nesting_depth(layout, depth):
    boilerplate = '<nav>Home</nav><div class="comments"><div><p>Well said</div></div><footer>Imprint</footer>'
    html = layout.format(unclosed="<div>" * depth, furniture=boilerplate)
    assert (
        extract_article_text(html)
        == extract_article_text(html, induce_wrapper(html, html))
        == "a\nThe story\nc"
    )


def test_malformed_html_yields_balanced_tokens_and_bounded_wrapper():
    rng = Random(2)
    fragments = "<div> </div> <p> </p> <li> <ul> </ul> <h1> <td> <nav> </nav> <article> <br> <a <!-- --> text more".split()
    pages = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    pages += [
        f'<section id="{generate_prose(rng, 1)}"><div>x</div></section>'
        for _ in range(300)
    ]
    wrapper = induce_wrapper(*pages)
    assert len(wrapper.children()) <= MAX_GROUPS
    for html in pages:
        tokens = list(tokenize_html(html))
        assert tokens.count(END) == sum(isinstance(token, StartTag) for token in tokens)
        assert set(extract_article_text(html, wrapper).splitlines()) <= {
            token.text for token in tokens if isinstance(token, TextBlock)
        }


def test_infers_one_wrapper_per_host_regardless_of_partitioning(spark, as_if_large):
    rng, rows, expected = Random(3), [], []
    for host_index, layout in enumerate(LAYOUTS):
        for _ in range(10 if host_index else 60):
            html, article = generate_page(rng, layout)
            rows.append(
                (
                    len(rows),
                    f"https://{rng.choice(['h', 'me@H'])}{host_index}.example:80/{len(rows)}",
                    html,
                )
            )
            expected.append((*rows[-1][:2], article, len(article)))
    pages_df = make_df(spark, PAGES, rows)
    wrappers_df = infer_wrappers(pages_df, fan_in=5)
    assert wrappers_df.count() == len(LAYOUTS)
    assert_same_rows(infer_wrappers(pages_df.repartition(3), fan_in=5), wrappers_df)
    assert_same_rows(extract_articles(pages_df, wrappers_df), expected)


def test_handles_edge_case_rows(spark):
    lines = [f"line {i} 🙂" for i in range(30_000)]
    long_page = "<article>" + "".join(
        f"<div>{line}</div>" if i % 3 else f"<p>{line}" for i, line in enumerate(lines)
    )
    rows = [
        (None, None, "<p>a"),
        (1, "no host", "<p>b"),
        (2, "//c.example", None),
        (2, "//c.example", ""),
    ]
    rows += [(3, "//d.example", "<p>same")] * 3 + [(4, "//e.example", long_page)]
    expected_texts = ["a", "b", "", "", "same", "same", "same", "\n".join(lines)]
    articles_df = extract_articles(
        with_conflicting_columns(
            make_df(spark, PAGES, rows), "host", "wrapper", "text", "n_chars"
        )
    )
    assert_same_rows(
        articles_df,
        [
            (*row[:2], text, len(text))
            for row, text in zip(rows, expected_texts, strict=True)
        ],
    )
    assert extract_articles(make_df(spark, PAGES, [])).collect() == []
