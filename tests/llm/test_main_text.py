"""Test main-text extraction on synthetic pages and a document-to-page round trip."""

import pytest

from roadlens.llm.main_text import main_text
from roadlens.llm.queries import page_texts
from tests.llm.corpus import table
from tests.tables import bag, fetch_rows

PROSE = " ".join(
    ["The ferry left at dawn, and most of the town was there to see it go."] * 4
)
OTHER_PROSE = PROSE.replace("ferry", "train")
LINKS = "<ul>" + "<li><a href='/a'>Home of the news</a>" * 3 + "</ul>"
PAGES = {
    "marked article": (
        f"""<!DOCTYPE html><title>Tab</title><script>"</p>"</script><header><h1>Site</h1></header>
        <nav>{LINKS}</nav><div>{OTHER_PROSE}</div><article><header><h1>Ferry</h1><p>By Ada</header>
        <p>{PROSE}<div class="ad-slot">{OTHER_PROSE}</div><p>Yes.<aside>{OTHER_PROSE}</aside><p>a | b | c
        <section id=userComments><article>{OTHER_PROSE}</article></section></article><footer>End""",
        ["Ferry", PROSE, "Yes.", "a | b | c"],
    ),
    "no marks at all": (
        f"""<div>Site name</div><div>{LINKS}</div><div>Advert</div><h1>Ferry</h1>
        <div><p>Short start.<p>{PROSE}<ul><li>one<li>two</ul><p>{PROSE}<p>Short end.</div>
        <div>Follow us</div><div>{LINKS}</div><div>All rights reserved.</div>""",
        ["Ferry", "Short start.", PROSE, "one", "two", PROSE, "Short end."],
    ),
    "keywords without stop words": (
        f"<div>{'cheap ferry tickets ' * 20}</div><div>{PROSE}</div>",
        [PROSE],
    ),
    "a short block between link lists": (
        f"<main><p>{PROSE}</p>{LINKS}<p>More stories</p>{LINKS}</main>",
        [PROSE],
    ),
    "inline markup and references": (
        """<article><P title="a > b">Fish&nbsp;&amp;\n <b>ch</b>ips<br>&lt;p&gt; &#233;&#xE9; 1 < 2
        <!-- <p>no</p> --><button>Buy</button><a href=x>here</a><span hidden>no</span>.<br>
        <br>Next""",
        ["Fish & chips <p> éé 1 < 2 here.", "Next"],
    ),
    "wrappers that only sound like furniture": (
        f"<body class=sidebar><form><div class='has-sidebar'><main>{PROSE}<form>{OTHER_PROSE}</form>",
        [PROSE],
    ),
    "furniture alone": (
        f"<nav>{LINKS}</nav><div role=dialog>{OTHER_PROSE}</div><style>p{{}}",
        [],
    ),
    "cut off": (f"</div></p><p>{PROSE}<a href='never closed", [PROSE]),
    "deep and long": (
        "<div>" * 20_000 + f"<p>{PROSE}" * 2_000 + "<!--" * 20_000,
        [PROSE] * 2_000,
    ),
    "a reference of absurd length": ("<article>a&#" + "9" * 5_000 + ";", ["a\ufffd"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_blocks(name):
    html, expected_blocks = PAGES[name]
    assert main_text(html) == "\n\n".join(expected_blocks)


@pytest.mark.parametrize("count", [0, 9])
def test_handles_edge_case_rows(spark, count):
    page = (1, "u", "<article>\U0001f697 é")
    rows = [page, page, (None, None, None), (2, "v", "")][:count]
    source = {
        "pages": table(spark, rows, "page_id bigint, url string, html string, text int")
    }
    expected = [(1, "u", "\U0001f697 é", 3)] * 2 + [
        (None, None, "", 0),
        (2, "v", "", 0),
    ]
    assert bag(page_texts(spark, source)) == bag(expected[:count])


def test_sample_page_text_matches_source_documents(spark, sample):
    texts = {
        " ".join(text.split())
        for (text,) in fetch_rows(sample, "SELECT text FROM documents")
    }
    bodies = [
        row.text.partition("\n\n")[2] for row in page_texts(spark, sample).collect()
    ]
    assert bodies and all(" ".join(body.split()) in texts for body in bodies)


@pytest.mark.parametrize(
    "wrapper", ['form id="page"', 'div class="content-sidebar-wrap"']
)
def test_extracts_article_inside_boilerplate_like_wrapper(wrapper):
    story = "The bridge was closed for a week, and the traffic had to go by way of the old road."
    page = (
        f"<{wrapper}><nav><a href='/'>Home</a></nav>"
        f"<article><h1><span>Closed</span></h1><p>{story}<button>Share</button></p>"
        f"<div class='comments'><article><p>I say: {story}</p></article></div></article>"
        f"<aside>Also: {story}</aside>"
    )
    assert main_text(page) == f"Closed\n\n{story}"
    assert (
        main_text(f"<div id='comments'><article><h3>A reader</h3><p>{story}</p>") == ""
    )
