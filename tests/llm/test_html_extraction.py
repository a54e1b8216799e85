"""Templates and articles of web pages. All sites and pages here are made up for the tests."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, read_table_rows
from tests.llm.corpora import generate_text
from turnsmith.llm import html_extraction, queries
from turnsmith.llm.html_extraction import extract_article_text, extract_articles
from turnsmith.llm.html_page import Page
from turnsmith.llm.html_templates import infer_templates, extract_host

PAGES = queries.TABLES["pages"]
FRAGMENTS = '< > </ <p> </p> <li> <td> <tr> <b> </b> <div> </div> <div <h1> <main> <title> <!-- &# 9 =" x'.split()

# Tags and class names in these layouts do not separate content from boilerplate, so extraction needs a template.
LAYOUTS = {
    "named": (
        '<div class="q1">{menu}</div><div class="q2"><div class="q3"><h1>{title}</h1>{first}<div class="q4">{advert}'
        '</div>{rest}<p>{notice}</p></div><div class="q5">{comments}</div></div><div class="q6"><p>{terms}</p></div>'
    ),
    "bare": (
        "<div><ul><li>{menu}</ul></div><div><h1>{title}</h1><div>{first}<p>{notice}{rest}</div></div>"
        "<div>{comments}</div><div><p>{terms}</div>"
    ),
    "table": (
        "<table><tr><td><p>{menu}<p>{advert}<td><h1>{title}</h1>{first}{rest}<p>{notice}"
        "<tr><td>{comments}<td><p>{terms}</table>"
    ),
    "split": (
        '<div class="z1"><h1>{title}</h1><div class="z2">{first}</div><div class="z3"><p>{advert}</div>'
        '<div class="z4">{rest}</div>{comments}</div><div class="z5"><p>{terms}<p>{menu}</div>'
    ),
    "nested": (
        '<article><h1>{title}</h1><div class="k1">{first}{rest}</div><p>{notice}</p><div class="k2">{comments}</div>'
        "</article><p>{terms}</p>"
    ),
}


def generate_sentence(seed, n_words=12):
    return " ".join(generate_text(seed, n_words).split())


def generate_site_pages(layout, n_pages=24):
    """Yield (page_id, url, html, expected article text) rows for a site with the given layout."""
    rng = random.Random(layout)
    for page_id in range(n_pages):
        title, *paragraphs = (
            generate_sentence(rng.random(), 5 if n == 0 else 40)
            for n in range(rng.randint(3, 7))
        )
        comments = (
            f'<div class="r"><h4>{generate_sentence(rng.random(), 2)}</h4><p>{generate_sentence(rng.random(), 35)}</p></div>'
            for _ in range(rng.randint(0, 9))
        )
        body = LAYOUTS[layout].format(
            menu="".join(
                f'<a href="/{n}">{generate_sentence(rng.random(), 2)}</a> '
                for n in range(9)
            ),
            title=title,
            first=f"<p>{paragraphs[0]}</p>",
            rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
            advert=generate_sentence(rng.randrange(3), 20),
            notice="Sign up for our letters.",
            comments="".join(comments),
            terms=generate_sentence(0, 400),
        )
        yield page_id, f"https://{layout}.example.com/{page_id}", body, " ".join(
            [title, *paragraphs]
        )


def test_templates_extract_articles_without_semantic_markup(spark):
    rows = [row for layout in LAYOUTS for row in generate_site_pages(layout)]
    assert not any(
        extract_article_text(Page(markup), {}) == text for *_, markup, text in rows
    )
    rows.append(
        (
            99,
            "https://named.example.com/cut-off",
            '<div class="q2"><div class="q3"><h1>Ne',
            "Ne",
        )
    )
    pages = create_df(spark, [row[:3] for row in rows], PAGES).repartition(3)
    assert_same_rows(
        extract_articles(pages),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


@pytest.mark.parametrize("n_broadcast", [0, 1])
def test_applies_templates_to_hosts_over_broadcast_limit(
    spark, monkeypatch, n_broadcast
):
    rows = [
        *generate_site_pages("named", 40),
        *generate_site_pages("table"),
        (1, "https://lone.example.com/", "<p>a</p>", "a"),
        (2, None, "b", "b"),
    ]
    pages = create_df(spark, [row[:3] for row in rows], PAGES)
    templates = infer_templates(pages)
    n_largest_host_tokens = templates.filter("host = 'named.example.com'").count()
    monkeypatch.setattr(
        html_extraction, "MAX_BROADCAST_TOKENS", n_broadcast * n_largest_host_tokens
    )
    assert_same_rows(
        extract_articles(pages, templates),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


def test_infers_templates_for_small_sections_of_large_host(spark):
    sections = [
        *generate_site_pages("named", 3000),
        *generate_site_pages("table"),
        *generate_site_pages("split"),
        *generate_site_pages("nested"),
        *generate_site_pages("bare"),
    ]
    rows = [
        (n, f"https://large.example.com/{n}", markup, text)
        for n, (*_, markup, text) in enumerate(sections)
    ]
    pages = create_df(spark, [row[:3] for row in rows], PAGES).repartition(4)
    assert_same_rows(
        extract_articles(pages),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


def test_token_join_attaches_only_matching_roles_and_preserves_articles(
    spark, monkeypatch
):
    rows = [
        *generate_site_pages("named"),
        *(
            (n + 24, "//named.example.com", *rest)
            for n, _, *rest in generate_site_pages("table")
        ),
    ] * 2
    pages = create_df(spark, [row[:3] for row in rows], PAGES)
    templates = infer_templates(pages.filter("page_id > 0"))
    monkeypatch.setattr(html_extraction, "COMMON_SHARE", 2)
    assert_same_rows(
        extract_articles(pages, templates),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )
    for row in html_extraction._with_templates(
        pages.withColumn("host", extract_host(F.col("url"))), templates
    ).collect():
        assert row.template is None and {role.token for role in row.rare} <= set(
            Page(row.html, row.host).tokens
        )


def test_rare_classes_do_not_affect_enclosed_layout_depth(spark):
    def build_markup(n):
        paragraphs = "".join(
            f"<p>story {n} part {part}</p>" for part in range(1 + n % 3)
        )
        return (
            f"<main>series {n // 4}{paragraphs}end {n // 4}</main>"
            if n < 200
            else f"<main>{paragraphs}</main>"
        )

    pages = create_df(
        spark, [(n, "//h.example.com", build_markup(n)) for n in range(400)], PAGES
    )
    depths = {row.token: row.depth for row in infer_templates(pages).collect()}
    assert depths[Page(build_markup(0), "h.example.com").elements[-1].path] == 1


def test_template_generalizes_to_unseen_pages(spark):
    *train_rows, (page_id, url, markup, text) = generate_site_pages("named")
    templates = infer_templates(
        create_df(spark, [row[:3] for row in train_rows], PAGES)
    )
    assert (
        extract_articles(create_df(spark, [(page_id, url, markup)], PAGES), templates)
        .first()
        .text
        == text
    )


def test_nested_classes_get_depths_and_overlapping_classes_are_invalid(spark):
    def build_markup(n):
        extra = "<h5>New</h5>" if n % 2 else ""
        return f"<section>{extra}<ul>{'<li><h6>item</h6></li>' * (n + 1)}</ul></section><center>{extra}</center>"

    pages = create_df(
        spark,
        [(n, f"http://h.example.com/{n}", build_markup(n)) for n in range(10)],
        PAGES,
    )
    roles_by_token = {row.token: row for row in infer_templates(pages).collect()}
    _, *elements = Page(build_markup(1), "h.example.com").elements
    roles = {
        element.tag + element.parent.tag: roles_by_token[element.path]
        for element in elements
    }
    assert (
        roles["sectionbody"].class_id
        == roles["ulsection"].class_id
        != roles["liul"].class_id
        == roles["h6li"].class_id
    )
    assert (roles["sectionbody"].depth, roles["liul"].depth) == (0, 1)
    assert (
        roles["h5section"].class_id == roles["h5center"].class_id
        and roles["h5center"].depth is None
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "just  text &amp;\n more &#x1F427; &bogus; 1 < 2",
            "just text & more \U0001f427 &bogus; 1 < 2",
        ),
        ("<p>in<b>line</b><br>next<p title='a > b'>&lt;p&gt;", "inline next <p>"),
        (
            '<title>no</title><script>a="</p>"</script><style>p{}</style><!-- <p>no --><P>yes</P><script>cut',
            "yes",
        ),
        (
            "<nav>menu</nav><footer>legal</footer><form><label>name</label></form><div class='ad'>buy</div>",
            "",
        ),
        ("<div class='ad'>buy this and that now</div><article></article>", ""),
        (
            "<header><h1>Site</h1></header><article><header><h1>A</h1></header><p>b<aside>c</aside></article>",
            "A b",
        ),
        (
            "<main><p>a <span hidden>no</span><a href=x>b</a><div id=comments><p>long remark of a reader</div>",
            "a b",
        ),
        (
            "<form><div class='page has-sidebar'><p>the whole page is a form</div><div class=sidebar>no</div>",
            "the whole page is a form",
        ),
        (
            "<div><section><p>first part</section><section><p>second</section><ul><li><a href=x>link</a></ul></div>",
            "first part second",
        ),
        (
            "<div><p>story</div><div><h3>2 Comments</h3><p>a much longer remark of a reader</div>",
            "story",
        ),
        (
            "<div class=sidebar-left><h1>Comments</h1><p>story<h2>Leave a reply</h2><p>remark</div>",
            "Comments story",
        ),
        (
            "<title>A story | Site</title><h2>A story</h2><div class=b><div class=p>first</div><div class=p>next</div>"
            "<div class=c>Ann<p>hi</p></div></div><div class=d>other</div>",
            "A story first next",
        ),
        (
            "<div class=x><div>one</div><div>two</div><table><tr><td>3<td>4</table></div>",
            "one two 3 4",
        ),
    ],
)
def test_extracts_single_page_without_template(markup, text):
    assert extract_article_text(Page(markup), {}) == text


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    text = extract_article_text(Page("".join(fragments)), {})
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    long_text = generate_sentence(1, 100_000)
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "not a url", "<p>text", "text"),
        (
            4,
            "http://a.example.com/",
            f"{'<div class=d>' * 5000}<p>{long_text}{'<a ' * 50_000}",
            long_text,
        ),
        (5, "http://a.example.com/5", f"<p>&#{'9' * 5000};", "\ufffd"),
        *[
            (
                6,
                "http://copies.example.com/",
                "<article><p>the same page</article>",
                "the same page",
            )
        ]
        * 5,
        *[
            (
                n,
                "http://ONE.example.com/",
                f"<!-- {n} --><article><p>a story</article>",
                "a story",
            )
            for n in range(9)
        ],
        *[
            (
                n,
                "//two.example.com",
                f"<div>advert {n}</div><article><p>a story</article>",
                "a story",
            )
            for n in range(9)
        ],
    ]
    pages = create_df(spark, [case[:3] for case in cases], PAGES)
    conflicting_cols = dict.fromkeys(
        ["host", "template", "text", "page"], F.lit("other")
    )
    assert_same_rows(
        extract_articles(pages.withColumns(conflicting_cols)),
        [(*case[:2], case[3]) for case in cases],
    )


def test_query_extracts_every_article(spark, sample_dir):
    expected = []
    for page_id, url, markup in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.article_texts(spark, sample_dir), expected)


def test_handles_empty_input(spark):
    assert extract_articles(create_df(spark, [], PAGES)).collect() == []
