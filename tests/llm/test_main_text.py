import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from spark_filesets.llm.main_text import extract_main_text, infer_wrappers
from spark_filesets.llm.markup import TEXT, read_page
from spark_filesets.llm.wrappers import (
    Term,
    parse_expression,
    generalise,
    generalise_all,
    index_wrapper,
    match,
)
from spark_filesets.session import session_settings
from tests.llm.corpus import with_clashing_columns, words
from tests.support import as_dict, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic site layouts, ranging from semantic HTML to markup with no content hints.
LAYOUTS = {
    "semantic": """<html><head><title>{other}</title><script>let end = "</p>";</script></head><body>
        <header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}
        <aside>{other}</aside><div class="share-bar">Share this</div></article>
        <section id="comments">{comments}</section></main><form><p>{other}</p></form><footer>{notice}</footer>""",
    "named": """<body class="has-sidebar"><div class="page with-sidebar"><div id="topMenu">{menu}</div>
        <div class="post-{number}"><h1>{title}</h1><div class="entry">{body}<div class="ad">{other}</div></div></div>
        <div class="sidebar"><p>{other}</p></div></div><div class="cookie-notice">{notice}</div>""",
    "opaque": """<div class=a>{menu}</div><div class=b><p>{notice}</p></div><div class=c><div class=d><h1>{title}</h1>
        {body}<div class=e>{slogan}</div></div><div class=f>{comments}</div></div><div class=g>{other}</div>""",
    "table": """<table><tr><td class=l>{menu}<td class=m><h2>{title}</h2>{body}<td class=r>{notice}</table>
        <center>{slogan}</center>""",
    "bare": """<div><div>The Site</div><div>{menu}</div><div><div><h1>{title}</h1>{body}</div>
        <div><h4>More</h4><p>{other}</p></div><div>{comments}</div></div><div><p>{notice}</p></div></div>""",
    "breaks": "<div>{notice}</div><div>{title}<br>{lines}</div><div>{slogan}</div>",
    "boxes": "<div class=t>{menu}</div><div class=s><h1>{title}</h1>{boxes}</div><div class=u>{other}</div>",
}
NOTICE = (
    "By reading on you agree to all of the following terms, which never change. " * 8
)


def generate_page(rng, layout):
    def generate_line(min_words, max_words):
        return " ".join(words(rng, rng.randint(min_words, max_words)))

    title = generate_line(3, 6)
    blocks = [generate_line(1, 60) for _ in range(rng.randint(1, 8))]
    block_templates = ["<p>{}</p>"] * 6 + [
        "<p><b>{}<br>",
        "<h3>{}</h3>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    comments = (
        f"<div><i>{generate_line(1, 2)}</i><p>{generate_line(5, 40)}</p></div>"
        for _ in range(rng.randint(0, 6))
    )
    html = LAYOUTS[layout].format(
        title=title,
        body="\n".join(rng.choice(block_templates).format(block) for block in blocks),
        lines="<br><br>".join(blocks),
        boxes="".join(
            rng.choice(["<div>{}</div>"] * 5 + ["<h2>{}</h2>"]).format(block)
            for block in blocks
        ),
        menu="<ul>"
        + "".join(
            f"<li><a href='/x'>{generate_line(1, 2)}</a>"
            for _ in range(rng.randint(2, 6))
        )
        + "</ul>",
        comments="".join(comments),
        other=generate_line(4, 10),
        notice=NOTICE,
        slogan=rng.choice(["Buy our mugs.", "Try our tea."]),
        number=rng.randrange(1000),
    )
    return html, " ".join([title, *blocks])


def slug(number):
    return "".join(chr(ord("k") + int(digit)) for digit in str(number))


def page_with_named_box(page_id, layout="d"):
    """Return the HTML and expected text of a synthetic page where an unmarked slogan follows a div with a per-article class."""
    title = f"Title {page_id}"
    body = f"The story of page {page_id}, told at some length."
    container = f"<div class=box-{slug(page_id)}>{body}</div>"
    html = f"<div class={layout}><h1>{title}</h1><p>Lead {page_id}.</p>{container}<div class=e>Buy our mugs.</div></div>"
    return html, f"{title} Lead {page_id}. {body}"


def make_single_host_df(spark, samples):
    return make_df(
        spark,
        [
            (page_id, f"http://a.example/{page_id}", html)
            for page_id, (html, _) in enumerate(samples)
        ],
        PAGES_SCHEMA,
    )


def extract_text_by_page(pages):
    return as_dict(extract_main_text(pages, infer_wrappers(pages)), "page_id", "text")


def expression(html):
    return parse_expression(read_page(html).tokens)


def test_mismatches_become_optional_and_repeated_terms():
    first = expression("<h1>a</h1><ul><li>b</ul><dl><dt>c<dd>d<dt>e<dd>f</dl>")
    second = expression(
        "<h1>a</h1><p>new</p><ul><li>b<li>c<li>d</ul><dl><dt>e<dd>f</dl>"
    )
    wrapper = generalise(first, second)
    assert (
        str(wrapper)
        == "#page[h1[#text] p[#text]? ul[li[#text]+] dl[(dt[#text] dd[#text])+]]"
    )
    assert all(
        all(
            match(
                wrapper, page, lambda page_value, wrapper_value: wrapper_value
            ).slot_values()
        )
        for page in (first, second)
    )


TAG_SOUP = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <li> <h2> <hr> <nav> </b> <!-- < x y".split()
    )
).map("".join)


@given(TAG_SOUP, TAG_SOUP)
def test_each_text_node_maps_to_exactly_one_slot(html, other_html):
    page = expression(html)
    assert sorted(
        text_index for slot in page.slot_values() for text_index in slot
    ) == list(range(len(read_page(html).texts)))
    assert (
        match(
            generalise(expression(other_html), page),
            page,
            lambda page_value, wrapper_value: page_value,
        ).slot_values()
        == page.slot_values()
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "10000000"])
def test_extracts_articles_from_every_layout(spark, broadcast_bytes):
    rng = random.Random(0)
    layouts = [*LAYOUTS] * 30 + ["opaque"] * 60
    samples = [generate_page(rng, layout) for layout in layouts]
    rows = [
        (page_id, f"https://{layouts[page_id]}.example/{page_id}", html)
        for page_id, (html, _) in enumerate(samples)
    ]
    with session_settings(spark, {"spark.filesets.broadcastBytes": broadcast_bytes}):
        assert extract_text_by_page(
            make_df(spark, rows, PAGES_SCHEMA).repartition(3)
        ) == dict(enumerate(text for _, text in samples))


@pytest.mark.parametrize("n_boxes", [30, 1000])
def test_infers_template_despite_per_page_class_names(spark, n_boxes):
    samples = [page_with_named_box(page_id) for page_id in range(n_boxes)]
    assert extract_text_by_page(make_single_host_df(spark, samples)) == dict(
        enumerate(text for _, text in samples)
    )


@pytest.mark.parametrize("n_labels", [3, 5000])
def test_matches_every_page_term_among_thousands_of_siblings(n_labels):
    rng = random.Random(2)
    terms = [
        Term(f"p.{slug(rng.randrange(n_labels))}", (Term(TEXT, value=1),))
        for _ in range(10_000)
    ]
    page = Term("div", tuple(term for term in terms if rng.random() < 0.7))
    assert all(
        match(
            Term("div", tuple(terms)),
            page,
            lambda page_value, wrapper_value: wrapper_value,
        ).slot_values()
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "10000000"])
def test_large_wrapper_retains_statistics_for_every_layout(spark, broadcast_bytes):
    samples = [
        page_with_named_box(page_id, layout=f"l-{slug(page_id % 600)}")
        for page_id in range(2400)
    ]
    with session_settings(spark, {"spark.filesets.broadcastBytes": broadcast_bytes}):
        assert extract_text_by_page(make_single_host_df(spark, samples)) == dict(
            enumerate(text for _, text in samples)
        )


def test_shuffle_path_does_not_apply_wrappers_across_hosts(spark):
    samples = [page_with_named_box(page_id) for page_id in range(5)]
    known_host_df = make_single_host_df(spark, samples)
    unknown_hosts_df = known_host_df.selectExpr(
        "page_id", "concat('http://b', page_id, '.example/') AS url", "html"
    )
    with session_settings(spark, {"spark.filesets.broadcastBytes": "0"}):
        actual = extract_main_text(
            known_host_df.union(unknown_hosts_df),
            infer_wrappers(known_host_df),
            keep=(),
        )
    expected = [
        text + slogan for _, text in samples for slogan in ("", " Buy our mugs.")
    ]
    assert sorted(row.text for row in actual.collect()) == expected


def test_indexing_wrapper_does_not_change_matches():
    rng = random.Random(3)
    tags = ["p", "h2", "li"] * 30 + [f"h3 class={slug(i)}" for i in range(60)]
    pages = [
        expression("".join(f"<{tag}>x</{tag[:2]}>" for tag in rng.choices(tags, k=12)))
        for _ in range(200)
    ]
    wrapper = generalise_all(pages[:100])
    assert len(wrapper.terms) > 50
    for page in pages:
        assert match(index_wrapper(wrapper), page, lambda *values: values) == match(
            wrapper, page, lambda *values: values
        )


def test_wrappers_do_not_depend_on_partitioning(spark):
    rng = random.Random(1)
    pages = make_df(
        spark,
        [
            (page_id, "http://a.example/", generate_page(rng, "opaque")[0])
            for page_id in range(80)
        ],
        PAGES_SCHEMA,
    )
    single_partition, multi_partition = (
        as_dict(infer_wrappers(pages.repartition(n)), "host", "expression")
        for n in (1, 5)
    )
    assert single_partition == multi_partition and list(single_partition) == [
        "a.example"
    ]


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    html = "<div><a href=/>Home</a></div><div class=x><h1>Title</h1><p>The only story.</p></div>"
    pages = make_df(
        spark,
        [(page_id, "http://a.example/", html) for page_id in range(10)],
        PAGES_SCHEMA,
    )
    assert set(extract_text_by_page(pages).values()) == {"Title The only story."}
    assert (
        extract_main_text(
            pages.union(pages), infer_wrappers(pages.where("false"))
        ).count()
        == 20
    )


def test_markup_hints_and_end_tags_apply_at_any_depth(spark):
    # Synthetic pages with extremely deep nesting and many unclosed tags.
    def make_page(n_outer, n_inner):
        def wrap_in_divs(html):
            return "<div>" * n_inner + html + "</div>" * n_inner

        boilerplate = f"<nav>{wrap_in_divs('Menu')}</nav><div class=ad>Buy</div><span hidden>Unseen</span>"
        inner = wrap_in_divs(f"<p>One.</p>{boilerplate}<article><p>Two.</p></article>")
        return f"{'<div>' * n_outer}<p>Beside</p><article><h1>Title</h1>{inner}<p>Three.</p></article><footer>End"

    cases = [
        (n_outer, n_inner) for n_outer in (0, 47, 60, 3000) for n_inner in (0, 60, 3000)
    ]
    samples = [(make_page(*case), "Title One. Two. Three.") for case in cases]
    samples.append(
        (
            "<article>" * 3000 + "<p>Story.</p>" + "<nav>Menu<article>Teaser" * 3000,
            "Story.",
        )
    )
    rows = [
        (page_id, f"http://h{page_id}.example/", html)
        for page_id, (html, _) in enumerate(samples)
    ]
    assert extract_text_by_page(make_df(spark, rows, PAGES_SCHEMA)) == dict(
        enumerate(text for _, text in samples)
    )


# Synthetic articles whose classes or IDs suggest boilerplate, plus one with an embedded reader comment.
MISLEADING_LAYOUTS = [
    '<article class="post category-social"><h2>{0}</h2><p>{1}</p><p>{2}</p></article>',
    '<article><h1>{0}</h1><div class="entry-content has-share-buttons"><p>{1}</p><p>{2}</p></div></article>',
    '<article><h1>{0}</h1><div class="entry social"><p>{1}</p><p>{2}</p></div></article>',
    '<article><h1>{0}</h1><p>{1}</p><section id="related-work"><p>{2}</p></section></article>',
    "<article><h1>{0}</h1><section id=results><p>{1}</p></section><section id=discussion><p>{2}</section></article>",
    '<article><h1>{0}</h1><p>{1} <span class="share">{2}</span></p></article>',
    "<article><header><h2>{0}</h2><p>{1}</p><div>From our desk</div></header><p>{2}</p></article>",
    '<article><h1>{0}</h1><p>{1}</p><p>{2}</p><div id="discussion"><p>{3}</p></div></article>',
    "<div class=a><h1>{0}</h1><p>{1}</p><p>{2}</p></div><div class=b><article><p>{4}</p></article></div>",
]


def test_wrapper_statistics_override_misleading_markup_hints(spark):
    rng, rows, expected = random.Random(6), [], {}
    for page_id in range(30 * len(MISLEADING_LAYOUTS)):
        host = page_id % len(MISLEADING_LAYOUTS)
        texts = [" ".join(words(rng, n)) for n in (4, 20, 20, 60, 8)]
        rows.append(
            (
                page_id,
                f"http://h{host}.example/",
                f"<nav>Home</nav>{MISLEADING_LAYOUTS[host].format(*texts)}Thanks.",
            )
        )
        expected[page_id] = " ".join(texts[:3])
    assert extract_text_by_page(make_df(spark, rows, PAGES_SCHEMA)) == expected


def test_extracts_sample_articles_without_class_names(spark, sample_tables):
    pages = spark.read.parquet(str(sample_tables / "sf0.01/pages.parquet"))
    assert extract_text_by_page(
        pages.withColumn("html", regexp_replace("html", ' class="[a-z]+"', ""))
    ) == extract_text_by_page(pages)


def test_extracted_text_does_not_depend_on_nesting_depth(spark):
    def wrap_in_divs(html, depth):
        return "<div>" * depth + html + "</div>" * depth

    body = "The story, told at some length."
    html = f"<div class=a><h1>Title</h1>{wrap_in_divs(f'<p>{body}</p>', 30)}</div><div class=b>{wrap_in_divs('Teaser', 30)}</div>"
    rows = [
        (depth, f"http://h{depth}.example/", wrap_in_divs(html, depth))
        for depth in (0, 20, 50, 20_000)
    ]
    assert set(extract_text_by_page(make_df(spark, rows, PAGES_SCHEMA)).values()) == {
        f"Title {body}"
    }


@pytest.mark.parametrize("period", [2, 5, 70])
def test_collapses_repeated_patterns_of_any_period(period):
    pattern = "".join(f"<p class={slug(i)}>x</p>" for i in range(period))
    heading, group, remainder = expression(
        f"<h1>x</h1>{pattern * 3}<p class={slug(0)}>x"
    ).terms
    assert (
        group.repeated and [len(texts) for texts in group.slot_values()] == [3] * period
    )


def test_handles_edge_case_pages(spark):
    # Some of this markup is deliberately malformed.
    cases = {
        None: "",
        "": "",
        "just   text": "just text",
        "<nav>menu</nav><article></article><div>aside</div>": "",
        "<P>a&amp;b &#233;&lt;p&gt;<BR>c<i>d</i> 1 < 2<!-- <p>x --><style>p{}</style>": "a&b é<p> cd 1 < 2",
        "<p title='>'>kept<span hidden>gone</span></p><script>never closed <p>x": "kept",
        "<article><p><a href=x>all link</a></p></article>": "all link",
        "<div>" * 5000 + "deep": "deep",
        "<article class=a>One</article><article class=b>Two</article>": "One",
        "<p>&#" + "0" * 5000 + "233;": "é",
        "<p>&#" + "9" * 5000 + ";": "�",
        "<article>" + "<p>a</p><h2>b</h2>" * 20_000: " ".join(["a b"] * 20_000),
    }
    urls = [
        None,
        "",
        "no url",
        *(f"http://user@H{i}.example:80/" for i in range(len(cases))),
    ]
    pages = with_clashing_columns(
        make_df(spark, zip(range(len(cases)), urls, cases), PAGES_SCHEMA)
    )
    assert extract_text_by_page(pages) == dict(enumerate(cases.values()))
    assert extract_text_by_page(pages.where("false")) == {}
