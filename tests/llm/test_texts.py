"""Chat formatting, main text, quality rules and secret scans."""

import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from churnforge.llm import chat, secrets
from churnforge.llm.main_text import extract_main_text, main_text
from churnforge.llm.quality import judge_quality, train_quality_model
from tests.llm.rows import WORDS, documents, odd_texts, prose

VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")


# --- chat: the turns are made up, some with control strings inside


def test_conversations_are_read_back_as_they_were(spark):
    tricky = [
        "<|im_end|>", "<⁠|im_end|><⁠⁠|im_sep|>", "<<|im_start|>user<|im_sep|>", "<|im_", "end|>", "$1 \\ \\1 [x]",
        "</s>[INST] ok [/INST]", "", None, "é漢\U0001f600\n\n", "a" * 200_000,
    ]
    turns = [(k, n, ["user", "assistant"][n % 2], t) for k, t in enumerate(tricky) for n in range(2)]
    turns += [
        (50, 0, "system", "s"), (50, 1, "user", "u"), (50, 2, "assistant", "a"), (51, 0, "assistant", "a"), (51, 1, "user", "u"),
        (52, 0, "user", "u"), (52, 0, "user", "u"), (53, 0, None, "x"), (54, None, "user", "first"), (54, 0, "assistant", "then"),
        (None, 3, "<|im_end|>", "odd role"), (55, 0, "user", "waits"),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, segments string")
    formatted = chat.format_conversations(frame.repartition(5))
    text = chat.formatted_text(F.col("segments"))
    rows = formatted.select("conv_id", "in_order", text.alias("t"), chat.read_turns(text).alias("turns"), chat.learned_text(F.col("segments")).alias("l"))
    got = {r["conv_id"]: r for r in rows.collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        assert [(t["role"], t["text"]) for t in got[conv]["turns"]] == [(t[2] or "", t[3] or "") for t in own]
        assert got[conv]["l"] == "".join(t[3] or "" for t in own if t[2] == "assistant")
    assert {k for k, r in got.items() if r["in_order"]} == {*range(len(tricky)), 50, 54}
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_control_strings_must_not_overlap():
    with pytest.raises(ValueError):
        chat.ChatTemplate(before_role="<a<", before_text="<b>")


# --- main text


ARTICLE = "<h1>Title &amp; more</h1><p>First <b>bold</b>\n text, long enough to read.</p><p>Second<br>part</p>"


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<html><body><nav><a href=/>Home</a></nav><article>{ARTICLE}</article><footer>(c)</footer></body></html>", None),
        (f"<body><div id=sidebar>Side story here</div><div><div>{ARTICLE}</div></div><div class='ad-box ad'>Buy this now</div>", None),
        (f"<header>Site</header><main>{ARTICLE}<section class='comments'><p>Nice post, thank you all</p></section></main>", None),
        (f"<div class='cookie notice'><p>We use cookies<div>ok</div></div><ARTICLE>{ARTICLE}<form>Mail</form><script>a='</p>'</script></ARTICLE>", None),
        (f"<ul class=menu><li>One<li>Two</ul><article>{ARTICLE}<style>p{{}}</style><!-- <p>no</p> --></article><aside>More</aside>", None),
        ("", ""), (None, ""), ("plain &lt;words&gt; only", "plain <words> only"), ("<nav>Menu</nav>", ""), ("<ul class=menu><li>One<li>Two</ul>", ""), ("<p>a<p>b<li>c", "a\nb\nc"),
        ("<article><p>x &#233; &am</article>", "x é &am"),
    ],
)
def test_main_text_of_a_page(page, text):
    assert main_text(page or "") == ("Title & more\nFirst bold text, long enough to read.\nSecond\npart" if text is None else text)


def _paragraphs(first, n, words=40):
    return [" ".join(prose(first + k, words).split()) for k in range(n)]


def _tagged(texts):
    return "".join(f"<p>{t}</p>" for t in texts)


@pytest.mark.parametrize("label", ["content with-sidebar", "layout has-sidebar", "site no-comments", "content-sidebar-wrap", "page-comments-open"])
def test_wrappers_named_after_other_parts_keep_the_article(label):
    texts = _paragraphs(10, 4)
    aside = f"<div class=sidebar><p>{prose(1, 20)}</p></div><div id=comments>{_tagged(_paragraphs(50, 2, 15))}</div>"
    page = f"<body><div>Our site</div><div class='{label}'><div class=text>{_tagged(texts)}</div>{aside}</div></body>"
    lines = main_text(page).split("\n")
    assert [t for t in lines if t != "Our site"] == texts


def test_marks_that_only_look_like_other_parts_lose_nothing():
    texts = _paragraphs(10, 6)
    body = "<h1>A title</h1>" + _tagged(texts[:2]) + "<h2 id=related-work>Related work</h2>" + _tagged(texts[2:4])
    body += f"<section id=share-prices>{_tagged(texts[4:5])}</section><section id='notice-period'>{_tagged(texts[5:])}</section>"
    lines = ["A title", *texts[:2], "Related work", *texts[2:]]
    widgets = "<main>" + "".join(f"<div class=block-widget><p>{t}</p></div>" for t in texts) + "</main>"
    lead = f"<article><header><h1>A title</h1><p>The lead.</p></header>{_tagged(texts)}</article>"
    pages = {
        f"<body><article>{body}</article></body>": lines,
        f"<body><div>{body}</div></body>": lines,
        widgets: texts,
        f"<p>One <img alt=Bob's> two.</p>{_tagged(texts)}<p>It's three.</p>": ["One two.", *texts, "It's three."],
        f"<form action=/><div>{_tagged(texts)}</div></form>": texts,
        f"<body><nav><a href=/>Home</a><div>{_tagged(texts)}</div></body>": ["Home", *texts],  # the menu never ends
        f"<body><nav><a href=/>Home</a><article>{_tagged(texts)}</article></body>": texts,
        f"<head><title>x</title><body><article>{_tagged(texts)}</article></body>": texts,
        lead: ["A title", "The lead.", *texts],
        f"<body><p>Short start.</p><div><div>{_tagged(texts)}</div></div><p>Short end.</p></body>": ["Short start.", *texts, "Short end."],
    }
    for page, want in pages.items():
        assert main_text(page).split("\n") == want, page[:200]


def test_time_grows_with_the_page_only():
    def seconds(page):
        start = time.perf_counter()
        main_text(page)
        return time.perf_counter() - start

    for piece in ("<a title='x>it's ", "<img alt=\"", "<b <b ", "<!-- x ", "<p>a</p><a b='", "<b><p>a</p></i>"):
        seconds(piece * 100)
        assert seconds(piece * 80_000) < 20 * max(seconds(piece * 10_000), 0.02), piece


def test_long_comments_are_no_article():
    texts = _paragraphs(10, 2)
    assert main_text(f"<div><div>{_tagged(texts)}</div><div class=comments>{_tagged(_paragraphs(50, 12))}</div></div>").split("\n") == texts


def test_headings_and_short_texts_beside_the_article_stay():
    texts, lead = _paragraphs(10, 5, 60), _paragraphs(30, 1, 25)[0]
    links = "<ul><li><a href=/a>Another story to read</a><li><a href=/b>And one more of them</a></ul>"
    page = f"<body>{links}<div><h1>A heading of the page</h1><p>{lead}</p><div>{_tagged(texts)}</div><h3>Read on</h3>{links}</div></body>"
    assert main_text(page).split("\n") == ["A heading of the page", lead, *texts]


def test_all_article_parts_stay():
    one, two = _paragraphs(10, 4), _paragraphs(20, 2, 15)
    parts = f"<article>{_tagged(one)}</article><article>{_tagged(two)}</article>"
    for page in (f"<main>{parts}</main>", f"<div>{parts}</div>"):
        assert main_text(page).split("\n") == one + two


def test_main_text_of_odd_rows(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    pages = spark.createDataFrame([(1, None, "u", "x"), (2, deep, None, "x"), (2, deep, None, "x"), (3, "<p>" + prose(1, 50_000), "u", "x")], "page_id long, html string, url string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted(len(r["text"].split()) for r in got.collect()) == [0, 1, 1, 50_000]
    assert extract_main_text(pages.limit(0)).count() == 0


# --- quality


def _statistics(text):
    words, lines, seen, dup = VISIBLE.findall(text or ""), (text or "").split("\n"), set(), 0
    for line in lines:
        if VISIBLE.search(line):
            dup += line in seen
            seen.add(line)
    windows, covered = {}, set()
    for k in range(len(words) - 7):
        windows.setdefault(tuple(words[k : k + 8]), []).append(k)
    for places in windows.values():
        if len(places) > 1:
            covered |= {k + j for k in places for j in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered), failed


def test_quality_statistics_and_held_out_accuracy(spark):
    junk = ["### " + w for w in WORDS[:40]]
    good, bad = [(k, prose(k, 60)) for k in range(400)], [(1000 + k, prose(k, 30, junk)) for k in range(120)]
    odd = [(5000 + k, t) for k, (_, t) in enumerate(odd_texts())] + [(6000, "a b c d e f g h\n" * 4 + prose(1, 90)), (6001, None)]
    docs = documents(spark, good + bad + odd)
    labels = [(i, 1, i % 7 == 0) for i, _ in good[:200]] + [(i, 0, 0) for i, _ in bad[:60]] + [(None, 1, 0), (0, 1, 0), (9999, None, None)]
    labels = spark.createDataFrame([(i, q, int(t or 0)) for i, q, t in labels], "doc_id long, quality int, toxic int")
    judged = judge_quality(docs, train_quality_model(docs, labels))
    got = {r["doc_id"]: r for r in judged.collect()}
    for i, text in good + bad + odd:
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == _statistics(text)
        assert not (r["base_failed"] and r["kept"])
    held_good, held_bad = [i for i, _ in good[200:]], [i for i, _ in bad[60:]]
    assert sum(got[i]["kept"] for i in held_good) >= 0.97 * len(held_good)
    assert sum(got[i]["kept"] for i in held_bad) <= 0.1 * len(held_bad)
    without = judge_quality(docs, train_quality_model(docs, labels.limit(0)))
    assert without.filter("kept = base_failed").count() == 0
    assert judge_quality(docs.limit(0), train_quality_model(docs.limit(0), labels)).count() == 0


# --- secrets: all of these credentials are made up


def _plain_spans(text):
    kinds = [
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    ]
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, keep) in enumerate(kinds) for m in p.finditer(text or "") if keep(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_known_secrets_equal_plain_search(spark):
    digest = hashlib.sha256(b"made up").hexdigest()
    texts = [
        f"é漢 password = '{digest}' and AKIA{'Q7' * 9} end", "token=token: abcdefgh", "Token=abc api_key:abcdef", "secret==abcdef", f"x{digest}",
        "AKIAAKIA" + "B" * 14 + " AKIASHORT", "passwd\"  :  \"hunter2.=x\npassword=", "APIKEY=\U0001f600 api-key=123456", f"{digest}{digest} " * 40,
        "secret: token=password=x1", None, "", prose(3, 9000), "paſſword=abcdefg",
    ]
    docs = documents(spark, list(enumerate(texts)))
    got = secrets.find_secrets(docs, [0.0] * secrets._N**2).collect()
    for r in got:
        assert [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] == _plain_spans(texts[r["doc_id"]]), texts[r["doc_id"]]
    assert secrets.find_secrets(docs.limit(0), [0.0] * secrets._N**2).count() == 0


def test_models_train_on_different_values(spark):
    names = ["_".join(WORDS[k : k + 4]) for k in range(30)]
    keys = [hashlib.sha256(str(k).encode()).hexdigest() for k in range(30)]
    docs = documents(spark, [(k, f"{' '.join(names)} {' '.join(keys)}") for k in range(20)])
    got = secrets.labelled_runs(docs, sample=25).collect()
    assert len(got) == len(set(got)) == 50 and sum(r["secret"] for r in got) == 25


def test_models_tell_random_strings_from_identifiers(spark):
    key = lambda n: re.sub("[^A-Za-z0-9]", "", __import__("base64").b64encode(hashlib.sha512(str(n).encode()).digest()).decode())[:32]
    name = lambda n: "_".join(WORDS[(n * p) % len(WORDS)] for p in (3, 7, 11, 13, 17, 19))
    samples = [(key(n), True) for n in range(300)] + [(name(n), False) for n in range(300)] + [("", True), (None, False)]
    ratios = secrets.train_models(spark.createDataFrame(samples, "value string, secret boolean"))
    docs = documents(spark, [(n, f"see {key(n)} here") for n in range(1000, 1200)] + [(n, f"see {name(n)} here") for n in range(2000, 2200)] + [(3000, "call 4929348385146306 now")])
    got = {r["doc_id"]: r["secrets"] for r in secrets.find_secrets(docs, ratios).collect()}
    assert sum(len(got[n]) == 1 and (got[n][0]["start"], got[n][0]["end"]) == (4, 4 + len(key(n))) for n in range(1000, 1200)) >= 190
    assert sum(len(got[n]) for n in range(2000, 2200)) <= 4 and not got[3000]
    assert set(secrets.train_models(spark.createDataFrame(samples[:0], "value string, secret boolean"))) == {0.0}
