"""Vector search, chat windows, page text and components; all rows are made up for the tests."""

from __future__ import annotations

import time

import numpy as np

from obsflow.llm import chat_windows, main_text, top_vectors
from obsflow.llm.components import connected_components


def test_top_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=(400, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_vectors.top_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect()]
    whole, expected = np.floor(64 * values).astype(int), []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        expected += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(order)]
    assert got == expected
    assert top_vectors.top_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_chat_windows_read_back(spark):
    says = "</s>[INST] ok <|im_end|>\n <\\|im_start|> [/INST]"
    turns = [(1, 0, "system", "be brief")] + [(1, i, "assistant" if i % 2 == 0 else "user", f"{i} " + says * (i % 9)) for i in range(1, 60)]
    turns += [(2, 0, None, None), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (3, 5, "assistant", "x" * 9000)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_windows(df, budget=400, history=60)
    assert windows.where("conv_id = 1").count() > 5
    assert windows.where("conv_id = 1 AND NOT startswith(text, '<|im_start|>system\nbe brief')").count() == 0
    read = {r.conv_id: r for r in chat_windows.read_back(windows).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert read[conv].turns == "".join(f"{r}\n{t}\n" for r, t in own)
        assert read[conv].targets == "".join(t for r, t in own if r == "assistant")
        assert read[conv].n_turns == len(own)
    assert chat_windows.format_windows(df.limit(0)).count() == 0


def test_an_answer_never_stands_without_its_question(spark):
    # Invented turns; every question is longer than the history.
    turns = [(1, i, "assistant" if i % 2 else "user", f"{i} " + "why " * (5 if i % 2 else 150)) for i in range(40)]
    windows = chat_windows.format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=600, history=60).collect()
    assert len(windows) > 5
    for w in windows:
        assert all(w.text[: target.start].split(chat_windows.BEGIN)[-2].startswith("user\n") for target in w.loss)
        assert len(w.text) / 3 <= 600
    assert sum(len(w.loss) for w in windows) == 20


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies, many, many.</div>
    <div id=content><h1>Title &amp; more</h1><p>First, <b>bold</b>text,\n here.<p>Second one<br>goes on, with commas, too.</div>
    <aside>Side, bar, text.</aside><div class="comments"><p>A reader, said, this.</p></div><script>var a = "<p>no</p>";</script>
    <form><p>Sign up, now, here.</p></form><footer>End</footer></body></html>"""
    rows = [(1, "u", html), (2, "u", None), (3, None, ""), (4, "u", "<p>only &lt;this&gt;"), (5, "u", "</div><<>><p")]
    got = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "Title & more First, boldtext, here. Second one goes on, with commas, too."
    assert got[2].text == got[3].text == "" and got[4].text == "only <this>" and got[4].n_chars == 11


def test_main_text_keeps_an_article_inside_a_form_or_named_wrapper():
    article = "<h1>Title</h1>" + "<p>A sentence of the article, with commas, and more.</p>" * 5
    text = "Title" + " A sentence of the article, with commas, and more." * 5
    around = "<div class='sidebar'><p>Side text.</p></div><form class='search'><p>Find, it, here.</p></form>"
    for wrapper in ("<div class='content has-sidebar'>{}</div>", "<form id='page'>{}</form>", "<div class='post comments-open'>{}</div>", "<form><div class='share'>{}</div></form>"):
        assert main_text.main_text(f"<body>{wrapper.format(f'<div>{article}</div>{around}')}</body>") == text
    thread = "<div class='comments'>" + "<p>A reader says, well, a lot about it.</p>" * 12 + "</div>"
    assert main_text.main_text(f"<body><div>{article}</div>{thread}</body>") == text


def test_main_text_keeps_an_article_split_over_several_elements():
    long = "<p>A sentence of the article, with commas, and more.</p>" * 8
    html = f"""<body><div><h2>Title</h2><div class='lead'><p>Short lead.</p></div><div class='text'>{long}</div>
    <blockquote>A quote.</blockquote><div><p>The end.</p></div><div><a href=x>Next page</a> <a href=y>Home</a></div></div></body>"""
    assert main_text.main_text(html) == "Title Short lead." + " A sentence of the article, with commas, and more." * 8 + " A quote. The end."


def test_main_text_leaves_out_long_parts_beside_a_short_article():
    long = "<p>Somebody else says, well, a lot about something else.</p>" * 20
    for article in ("<article><p>Short article.</p></article>", "<main><p>Short article.</p></main>", "<div><p>Short article.</p></div>"):
        for part in ("<form>{}</form>", "<div class='sidebar'>{}</div>", "<div id='comments'>{}</div>", "<ol class='comment-list'><li><article class='comment'>{}</article></ol>"):
            assert main_text.main_text(f"<body>{article}{part.format(long)}</body>") == "Short article.", (article, part)


def test_main_text_drops_no_part_of_the_article():
    long, text = "<p>A sentence of the article, with commas, and more.</p>" * 8, " ".join(["A sentence of the article, with commas, and more."] * 8)
    pages = {
        f"<article><header><h1>Title</h1><nav>Menu</nav>By us</header>{long}</article>": f"Title {text}",
        f"<div>Bare text, <b>bold</b> too.<div>{long}</div>An end.</div><footer>Foot</footer>": f"Bare text, bold too. {text} An end.",
        f"<div><section><div>{long}</div></section><section><div>{long}</div></section></div>": f"{text} {text}",
        f"<article>{long}<p class='share-price'>It cost 5.</p><section id='related-work'><p>Others did so.</p></section><div class='share-buttons'>Send</div></article>": f"{text} It cost 5. Others did so.",
        f"<form><article>{long}</article></form><p>Legal words.</p>": text,
    }
    for html, expected in pages.items():
        assert main_text.main_text(f"<html><body>{html}</body></html>") == expected


def test_main_text_of_deeply_nested_pages_takes_linear_time():
    for tag in ("div", "b", "section"):
        n = 50_000
        began = time.process_time()
        assert main_text.main_text(f"<{tag}>word</i>" * n).split() == (["word" * n] if tag == "b" else ["word"] * n)
        assert time.process_time() - began < 20


def test_components_of_paths_stars_and_loops(spark, work):
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 120)] + [(7, 7), (201, 200), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), f"{work}/c").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)} | {200: 200, 201: 200}
