import math
import random
import re
import string
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from groundswell.llm.markup import ParsedPage
from groundswell.llm.site_style import extract_main_text
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import table, with_conflicting_columns

# Synthetic HTML pages mapped to their expected main text. Several are intentionally malformed.
SINGLE_PAGE_CASES = {
    "<p>One<p>Two <b>bo</b>ld<br>next": "One Two bold next",
    "<p>a &amp;lt; b&#33; &quot;c&quot; &eacute; 1 < 2</p>": 'a &lt; b! "c" é 1 < 2',
    "<title>t</title><style>p{}</style><script>if (a<b) x='</p>'</script><!-- <p>no --><p> so \n\t far ": "so far",
    '<P title="a > b">Upper</P><p hidden>unseen</p>': "Upper",
    "<header>Site</header><main><header><h1>Title</h1></header><ul><li>a<li>b</ul></main><aside>More": "Title a b",
    "<article><h1>Title</h1><p>Body<div class='ad'>Buy</div><p>End<form>Sign up</form><section id=comments><p>First!": (
        "Title Body End"
    ),
    "<form><div class='has-sidebar'><main><p>Wrapped</p></main></div></form>": "Wrapped",
    "<nav><a href=/>Home</a></nav><footer>Legal</footer>": "",
    "<p>Seen <span hidden>un<span>se</span>en</span>again<i style='DISPLAY : none'>unseen</i>": "Seen again",
    "<main><p>Before <a class=ad-link href=/buy>Buy</a> after</p><ins class=ads><div>Buy</div></ins>": "Before after",
    "<p>Open <span hidden>never closed<p>Next": "Open Next",
    "<body hidden><p>One <img hidden><input hidden><span hidden/>two <span class=comment>#3</span>": "One two #3",
    "<app-sidebar-layout><main><cookie-banner>Accept</cookie-banner><ad-slot/><p>A <x-b>bo</x-b>dy": "A body",
    f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};": "\ufffd A \ufffd",
    "no markup": "no markup",
    "<p>cut off <a hr": "cut off",
    "": "",
    None: "",
}
# Synthetic site layouts mapped to their expected main text. Placeholder values vary per page.
SITE_LAYOUT_CASES = {
    '<div class="content-sidebar-wrap"><div><p>{a}</div><div class=sidebar>{b}</div></div>': "{a}",
    '<div class="story social-science"><h1>{a}</h1><p>{b}</div>': "{a} {b}",
    "<div class=social-science><p>{a}<p>{b}</div>": "{a} {b}",
    "<form><div class=menu>Home</div><div><p>{a}<p>{b}</div></form>": "{a} {b}",
    '<article><p>{a}<section id="related-work"><h2 id="market-share">Share</h2><p>{b}</article>': "{a} Share {b}",
    '<article><h2><span id="AD_79">AD 79</span></h2><p>{a}</article>': "AD 79 {a}",
    "<article><p>{a}<div><table><tr><td>Sales<td>{n}</table></div></article>": "{a} Sales {n}",
    "<h1>{a}</h1><article><p>{b}</article>": "{a} {b}",
    '<div><p>{a}</div><div id="disqus_thread"><p>{b} {b} {b}</div>': "{a}",
}
PAGE_TEMPLATE = (
    "<div class=navbar>Home News Sport</div><div id=cookie-notice>We use cookies to make this site work.</div>"
    "{}<div class=footer>All rights reserved. No part of this site may be copied without our consent.</div>"
)
HTML_FRAGMENTS = "<div> </div> <p> </p> <li> </ul> <td> <tr> <h1> </h2> <main> <a> </b> x &amp;".split()


def make_pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def random_sentence(rng):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12))


def test_single_page_sites_use_markup_heuristics(spark):
    rows = [
        (page_id, f"https://site{page_id}.example/", html)
        for page_id, html in enumerate(SINGLE_PAGE_CASES)
    ]
    assert collect_sorted_tuples(
        extract_main_text(make_pages(spark, rows)), "page_id", "text"
    ) == list(enumerate(SINGLE_PAGE_CASES.values()))


def test_entropy_separates_boilerplate_from_content_without_markup_hints(spark):
    rng = random.Random(13)
    template = " ".join(random_sentence(rng) for _ in range(3))
    rows = []
    expected = []
    for page_id in range(40):
        content = random_sentence(rng)
        boilerplate = f"{template} visitor {page_id}"
        host, (top, bottom) = (
            ("A.example", (boilerplate, content))
            if page_id % 2
            else ("b.example:80", (content, boilerplate))
        )
        rows.append(
            (
                page_id,
                f"http://{host}/{page_id}",
                f"<div class=x><p>{top}</div><div class=y><p>{bottom}</div>",
            )
        )
        expected.append((page_id, content))
    assert (
        collect_sorted_tuples(
            extract_main_text(make_pages(spark, rows).repartition(3)), "page_id", "text"
        )
        == expected
    )


def test_keeps_content_and_removes_boilerplate_despite_misleading_or_obfuscated_attributes(
    spark,
):
    rng, rows, expected = random.Random(15), [], []
    obfuscated_template = re.sub(
        r"(class|id)=[\w-]+",
        lambda match: f"{match[1]}=x{match[0][::-1][:4]}",
        PAGE_TEMPLATE,
    )
    for site_id, (template, body) in enumerate(
        (template, body)
        for template in (PAGE_TEMPLATE, obfuscated_template)
        for body in SITE_LAYOUT_CASES
    ):
        for page_index in range(20):
            fields = {
                "a": random_sentence(rng),
                "b": random_sentence(rng),
                "n": 100 + page_index,
            }
            expected.append((len(rows), SITE_LAYOUT_CASES[body].format(**fields)))
            rows.append(
                (
                    len(rows),
                    f"https://site{site_id}.example/{page_index}",
                    template.format(body.format(**fields)),
                )
            )
    assert (
        collect_sorted_tuples(
            extract_main_text(make_pages(spark, rows)), "page_id", "text"
        )
        == expected
    )


def test_removes_block_repeated_in_every_article_without_markup_hints(spark):
    rng = random.Random(14)
    bodies = [(random_sentence(rng), random_sentence(rng)) for _ in range(12)]
    layout = "<article><h1>{}</h1><div class=box>Follow us for more.</div><p>{}</p></article>"
    rows = [
        (page_id, "https://news.example/", layout.format(*body))
        for page_id, body in enumerate(bodies)
    ]
    assert collect_sorted_tuples(
        extract_main_text(make_pages(spark, rows)), "page_id", "text"
    ) == list(enumerate(map(" ".join, bodies)))


def test_long_and_deeply_nested_pages_are_not_truncated(spark):
    rows = [
        (1, "//a.example", "<article>" + "<p>word</p>" * 100_000),
        (2, "//b.example", "<div>" * 5000 + "deep"),
    ]
    assert collect_sorted_tuples(
        extract_main_text(make_pages(spark, rows)), "text"
    ) == [("deep",), (" ".join(["word"] * 100_000),)]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    html = "<nav>Menu</nav><p>Body"
    rows = [(1, "https://a.example/", html)] * 2 + [
        (None, None, html),
        (2, "no address", html),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            make_pages(spark, rows), "text", "host", "layout_id", "blocks"
        )
    )
    assert collect_sorted_tuples(extracted_df) == collect_sorted_tuples(
        make_pages(spark, [(*row[:2], "Body") for row in rows])
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages(spark, [])).count() == 0


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_preserves_text_for_any_tag_order(fragments):
    parsed_text = "".join(text for _, text in ParsedPage("".join(fragments)).blocks)
    assert parsed_text == "".join(
        fragment for fragment in fragments if not fragment.startswith("<")
    ).replace("&amp;", "&")


def compute_expected_main_texts(pages, min_importance):
    """Return the expected main text of each page of a site.

    Assumes all pages share the same DOM branches, each with one text block and no markup hints.
    """
    entropies = [
        0.9
        * -sum(
            n / len(pages) * math.log(n / len(pages), len(pages))
            for n in Counter(texts).values()
        )
        for texts in zip(*pages)
    ]
    weighted_lengths = [
        (entropy + 0.01) * sum(map(len, texts))
        for entropy, texts in zip(entropies, zip(*pages))
    ]
    threshold = min_importance * max(
        entropies[weighted_lengths.index(max(weighted_lengths))], 0.1
    )
    return [
        " ".join(
            text
            for text, entropy in zip(page, entropies)
            if max(entropy, 0.1) >= threshold
        )
        for page in pages
    ]


def test_sites_without_markup_hints_match_reference_style_tree(spark):
    rng, rows, expected = random.Random(8), [], []
    for site_id in range(40):
        text_pools = [
            [
                "".join(rng.choices(string.ascii_lowercase, k=length))
                for _ in range(rng.choice([1, 2, 3, 5, 9, 60]))
            ]
            for length in rng.sample(range(20, 200), 5)
        ]
        site_pages = [
            [rng.choice(pool) for pool in text_pools]
            for _ in range(rng.randrange(8, 30))
        ]
        for page, text in zip(site_pages, compute_expected_main_texts(site_pages, 0.6)):
            markup = "".join(
                f"<div class=zq{suffix}>{block}</div>"
                for suffix, block in zip("vwxyz", page)
            )
            expected.append((len(rows), text))
            rows.append((len(rows), f"https://site{site_id}.example/", markup))
    pages_df = table(spark, rows, "page_id long, url string, html string").repartition(
        3
    )
    assert (
        collect_sorted_tuples(extract_main_text(pages_df, 0.6), "page_id", "text")
        == expected
    )
    assert {len(text.split()) for _, text in expected} >= {1, 2, 3, 4}
