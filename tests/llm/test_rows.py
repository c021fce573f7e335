"""Operators that judge every text by itself, against plain Python on small made-up texts."""

from __future__ import annotations

import os
import re
import time
from collections import Counter

import pytest
from tokenizers import Tokenizer

from cinedine.llm import articles, private_data, quality, tokens, toxicity

PROSE = "The quick fox walks over the quiet hill and looks for a warm place to sleep before night falls again.\n"

# Made up for the test: no real person, card or account.
TEXTS = [
    None,
    "",
    " \n\t ",
    PROSE * 2,
    PROSE + "Home | News | Sport | About\nAll rights reserved.",
    "Home | News | Sport | About | Help | Terms | Jobs | Press | More | Shop | Map | Blog " * 3,
    "one two three four five six seven eight nine " * 4 + "end",
    "mail a.b@x.example.com_c@y.example.org and .@z.q, host 10.0.0.255 or 1.2.3.256 or 001.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +1 (578) 555-6437 or +12",
    "iban DE89 3704 0044 0532 0130 00 é😀 a@b.cd",
    "x" * 50_000 + "@" + "9" * 50_000 + " 1 2 3" * 3000,
    "it's  a test <|endoftext|> naïve 東京 \x1c\x85 don't\n\n  stop ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def _counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts(docs):
    got = {r.doc_id: tuple(r)[1:7] for r in quality.quality_report(docs).collect()}
    assert got == {i: _counts(t or "") for i, t in enumerate(TEXTS)}


def test_quality_removes_lines_then_documents(docs):
    texts = [PROSE * 1 + "It was warm.\n" + "Home | News | Sport | About", "Home | News | Sport | About\n" * 1 + "a b | c d | " * 9, None]
    rows = docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in quality.clean(rows).collect()] == [PROSE + "It was warm."]


def _spans(text: str) -> list:
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, good) in rules.items() for m in re.finditer(p, text) if good(m[0])]


def test_private_spans(docs):
    for row in private_data.private_spans(docs).where("doc_id != 10").collect():
        got = [(s.kind, s.start, s.end) for s in row.spans if s.kind in ("email", "ip", "card", "phone")]
        assert got == _spans(TEXTS[row.doc_id] or ""), row.doc_id
        assert any(s.kind == "iban" for s in row.spans) == (row.doc_id == 9)


def test_context_decides_on_local_phone_numbers(spark):
    # Made up for the test: no real numbers.
    texts = {
        "Phone: 030 1234567": ["030 1234567"],
        "Tel:030 1234567 0171 2345678 or (040) 765-4321": ["030 1234567", "0171 2345678", "(040) 765-4321"],
        "Part 030 1234567": [],
        "call +1 (017) 555-7713": [],
        "call, card 4111 0111 1111 1112 or 0111 2222 3333 4444": [],
        "call, iban MT84 MALT 0110 0001 2345 MTLC AST0 01S": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in private_data.private_spans(rows).collect():
        text = list(texts)[row.doc_id]
        assert [text[s.start : s.end] for s in row.spans if s.kind == "local_phone"] == texts[text]


def test_long_runs_are_searched_in_linear_time(docs):
    assert private_data.private_spans(docs.where("doc_id = 10")).first().spans == []


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        got = tokens.count_tokens(docs, file.read(), limit=20).collect()
    library = Tokenizer.from_file(path)
    for row in got:
        text = TEXTS[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 20), row.doc_id


def test_articles(spark):
    page = (
        "<head><title>no</title></head><nav><a href='/'>Home</a></nav><div class='ad banner'>Buy<p>now</div>"
        "<article><h1>Head</h1><p>Some   <b>bold</b>&amp; text<br>more<p>Short.</p><div class='comments'>me too</div></article>"
        "<footer>&copy; x</footer><script>var a = '<p>no</p>'</script>"
    )
    plain = "<div><a href=1>Home</a> <a href=2>News</a></div><div>" + PROSE + "</div><div>" + PROSE + "</div><div class=footer>x"
    rows = [(1, "u", page), (2, "u", plain), (3, None, None), (4, "u", ""), (5, "u", "<<<>\"'<p"), (5, "u", "<<<>\"'<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", pages_clash())
    got = {r.page_id: r.text for r in articles.extract_articles(pages).collect()}
    assert got[1] == "Head Some bold& text more Short."
    assert got[2] == (PROSE + PROSE).replace("\n", " ").strip()
    assert got[3] == got[4] == ""


@pytest.mark.parametrize("page", [
    "<div class='header'><h1>Site</h1>{aside}</div><div id=content>{body}</div><div id=comments><p>{aside}</div>",
    "<main class='has-sidebar'><article>{body}</article><section id=comments><article>{aside}</article></section></main>",
    "<p class='cookie-notice'>{aside}</p><div>{body}</div><p class=ad>{aside}<br>{aside}</p><p id=siteFooter>{aside}",
])
def test_articles_end_where_comments_and_notices_begin(page):
    body, aside = f"<h1>Fox</h1><p>{PROSE}<p>Short.<p>{PROSE}", "I liked this story and hope to read many more of them here soon."
    assert articles.main_text(page.format(body=body, aside=aside)) == f"Fox {PROSE}Short. {PROSE}".replace("\n", " ").strip()


@pytest.mark.parametrize("start", [
    "<head><title>no</title><body>",
    "<head><meta charset=utf-8><title>no</title>",
    "<svg width='1'/>",
    "<svg><title/><style/><path d='M0'/></svg>",
    "<svg><foreignObject><p>no</p></foreignObject></svg>",
    "<svg><text>no</text>",
    "<select><option>no",
    "<svg-icon></svg-icon><!-->",
])
def test_articles_after_tags_without_an_end(start):
    assert articles.main_text(f"{start}<p>{PROSE}</p><script>no<p>no") == PROSE.strip()


def test_articles_keep_paragraphs_around_long_blocks():
    short, long = [PROSE.strip() * 3] * 5, [PROSE.strip() * 200] * 2
    blocks = short + long + short
    assert articles.main_text("".join(f"<p>{b}</p>" for b in blocks)) == " ".join(blocks)


@pytest.mark.parametrize("page", [
    "<article>Read more foxes.</article><div>{body}</div>",
    "<div>{body}</div><div class=sidebar><article>Read more foxes.</article><p>{body}</div>",
])
def test_articles_keep_text_beside_a_marked_teaser(page):
    body = f"<p>{PROSE}<p>{PROSE}"
    got = articles.main_text(page.format(body=body))
    assert got.replace("Read more foxes.", "").strip() == f"{PROSE}{PROSE}".replace("\n", " ").strip()


def test_articles_leave_out_short_lines_around_a_marked_article():
    page = f"<div>Edition 7</div><article><h1>Fox</h1><p>{PROSE}<p>End.</article><div>Imprint</div>"
    assert articles.main_text(page) == f"Fox {PROSE.strip()} End."


def pages_clash():
    from pyspark.sql import functions as F

    return F.lit("clash")


def test_toxicity_tolerates_broken_insults(spark):
    # Made-up labelled texts: the insults are the only difference between the classes.
    clean = [f"{PROSE} number {i} of the day {i * 7}" for i in range(60)]
    toxic = [f"{t} you stupid idiot and pathetic loser" for t in clean[:30]]
    model = toxicity.fit(clean + toxic, [False] * 60 + [True] * 30)
    texts = ["such a stu.pid idi*ot here", "s t u p i d and i.d.i.o.t", PROSE, "", None, "x" * 10_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.score >= 0.5 for r in toxicity.score(rows, model).orderBy("doc_id").collect()]
    assert got == [True, True, False, False, False, False]
    assert toxicity.Scorer(toxicity.fit([], [])).scores(["any"])[0] < 0.5


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert quality.clean(none).count() == quality.quality_report(none).count() == 0
    assert private_data.private_spans(none).count() == 0


def test_pages_keep_text_in_blocks_whose_names_only_sound_like_menus():
    page = "<article><h1>Fox</h1><div class='share-price'><p>{0}</p></div><section class='related-work'><p>{0}</p></section>{1}</article>"
    beside = "".join(f"<div class='{n}'><p>{PROSE}</p></div>" for n in ("share-bar", "relatedPosts", "x post_comments", "ad", "site-nav-2"))
    assert articles.main_text(page.format(PROSE, beside)) == f"Fox {PROSE.strip()} {PROSE.strip()}"


def test_hostile_texts_are_read_once(spark):
    """Long runs on which a pattern could start anew at every character."""
    pages = ["<" + "a" * 10**6, "<script " * 10**5, "<svg " * 10**5, "<title " * 10**5, "<!-- " * 10**5, '<a "' * 10**5]
    start = time.monotonic()
    assert [len(articles.main_text(p)) for p in pages[:5]] == [10**6 + 1, 0, 0, 0, 0]
    articles.main_text(pages[5])
    assert time.monotonic() - start < 10
    docs = spark.createDataFrame([(1, "#" * 10**6 + "a " + "!" * 10**6 + "a")], "doc_id long, text string")
    start = time.monotonic()
    assert [r.n_words for r in quality.quality_report(docs).collect()] == [2]
    assert time.monotonic() - start < 30


def test_account_numbers_before_capitals_and_secrets_by_context(spark):
    # made up for the test: example numbers of standards, and no real token
    token = "0f3a9c" * 6
    texts = [
        "IBAN BE68 5390 0754 7034 BIC GEBABEBB", "IBAN BE68539007547034, NO93 8601 1117 947 A", "IBAN BE68 5390 0754 7035",
        f'token = "{token}"', f"commit {token}", f"API_KEY={token}", "key " + "x" * 40,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in private_data.private_spans(docs).collect()}
    assert got == {
        0: ["BE68 5390 0754 7034"], 1: ["BE68539007547034", "NO93 8601 1117 947"], 2: [], 3: [token], 4: [], 5: [token], 6: [],
    }
