"""Quality, personal data, page text and vector search, on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from trialguard.llm.page_text import main_text, page_texts
from trialguard.llm.personal_data import document_spans, find, formatted_spans, mask
from trialguard.llm.quality_model import fit
from trialguard.llm.quality_rules import document_verdicts
from trialguard.llm.top_k import nearest_vectors
from trialguard.llm.tree_matching import Matcher, matching_texts, tree

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            right = {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 10 <= len(digits) <= 15}
            if right[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_formats_equal_their_patterns():
    draw = random.Random(1)
    parts = ["a@b.c", "1.2.3.4", "@", ".", "a", "-", "_", "255.", "1", "+1", "555-01", "4206194625839183", " ", "(5)", "99", "é", "%"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 14)))
        assert formatted_spans(text) == plain_spans(text), text


def test_contexts_reveal_other_identifiers(spark):
    rows = [(n, f"please write to the member{n}@mail.example today") for n in range(12)]
    rows += [(20, "please write to the member-number-77 today"), (21, "room number 12345 is free"), (22, None), (23, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in find(docs).collect()}
    assert [s.kind for s in found[20].spans] == ["email"] and not found[20].formatted_spans
    assert not found[21].spans and not found[22].spans and not found[23].spans
    masked = {r.doc_id: r.text for r in mask(docs).collect()}
    assert masked[1] == "please write to the <email> today" and masked[21] == "room number 12345 is free" and masked[22] is None
    assert document_spans(docs.limit(0)).collect() == []


def test_contexts_reveal_grouped_and_short_numbers_until_nothing_is_new(spark):
    # All numbers and addresses are made up for this test.
    seeds = [f"me{n}@mail.example" for n in range(90)]
    texts = [f"please call {x} now or later" for x in seeds]
    grouped, short = "please call 0171 234 5678 now or later", "please call 77 now or later"
    texts += [grouped, short, "room 77 is free", "it was 0171 234 5678, I think"]
    before, last = "please call", []
    for step in "abcdef":  # a context is trusted once the values of the step before are known
        new = [f"{step}-{n}-number" for n in range(6)]
        texts += [f"{before} {x}" for x in new + (seeds + last if last else [])]
        before, last = f"{step} says", new
    found = {r.text: [(s.start, s.end) for s in r.spans] for r in find(spark.createDataFrame([(t, t) for t in texts], "text string, doc string"), "text", "doc").collect()}
    assert found[grouped] == [(12, 25)] and found["it was 0171 234 5678, I think"] == [(7, 20)]
    assert found[short] == [(12, 14)] and found["room 77 is free"] == []
    assert all(found[t] for t in texts if "-number" in t)


def test_rules_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", "a", "a\n\na\n a"] + [" ".join(draw.choice("abcd|#\n") for _ in range(draw.randint(1, 120))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(40)], "doc_id long, quality int")
    for row in document_verdicts(docs, labels).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        counts = len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.kept and row.base_failed)


def test_model_finds_bad_passages_on_held_out_texts():
    draw = random.Random(5)
    good = lambda n: " ".join("".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 8))) for _ in range(n))
    bad = lambda n: " ".join(w.upper() + "!!" for w in good(n).split())
    texts = [good(300) if n % 2 else good(150) + bad(100) + good(50) for n in range(200)]
    labels = np.arange(200) % 2
    model = fit(texts[:120], labels[:120].astype(float))
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in zip(texts[120:], labels[120:])]) > 0.95
    assert 0 <= model.score(None) <= 1
    assert fit([], np.array([])).score("any") == 1


def test_pages_give_their_article(spark):
    page = "<html><head><title>t</title><script>x='</p>'</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><div class=story><h2>Head {0}</h2><p>Tea &amp; <b>milk</b>\n  {0}<br>more<p>End {0}</div><div id=comments>No!</div><footer>f</footer></body></html>"
    pages = [page.format(n) for n in range(5)]
    assert main_text(pages[3], "/html/body/div.story") == "Head 3\nTea & milk 3 more\nEnd 3"
    rows = [(n, f"https://a.example/{n}", p) for n, p in enumerate(pages)] + [(8, None, None), (None, "x", ""), (9, "https://b.example", "a < b <i>c")]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "Head 2\nTea & milk 2 more\nEnd 2" and found[8] == "" and found[None] == "" and found[9] == "a < b c"


def test_names_of_wrappers_and_headings_drop_no_article():
    story = "Tea grows on hills. " * 20
    page = f"<body><div class='has-sidebar'><h2 id='related-work'>Related work</h2><p>{story}</p><div class='sidebar'>Links</div></div><nav>Menu</nav></body>"
    assert main_text(page) == f"Related work\n{story.strip()}"
    assert main_text(f"<form class='aspnet'><div class='widget'><p>{story}</p></div></form><div class='ad-box'>Buy</div>") == story.strip()


def test_pages_of_rarer_layouts_keep_their_article(spark):
    story = lambda n: f"Story {n} tells of tea. " * 9 + "End"
    plain, other = "<body><div class=story><p>{0}</p></div></body>", "<body><div class=story><p>Teaser {1}</p></div><div class=film><p>{0}</p></div></body>"
    pages = [(n, f"https://a.example/{n}", (plain if n < 40 else other).format(story(n), n)) for n in range(46)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[n] == story(n) for n in range(46))


def test_constant_texts_inside_the_article_and_other_layouts(spark):
    story = lambda n: f"Story {n} tells of tea. " * 9 + "End"
    plain = "<body><div class=top>Tea site</div><div class=story><p>{0}</p><p class=x>Read our terms</p><p>More {1}</p></div></body>"
    other = "<body><div class=story><p>Teaser {1}</p></div><div class=film><p>{0}</p><p class=x>Rate this film</p></div></body>"
    pages = [(n, f"https://a.example/{n}", (plain if n < 40 else other).format(story(n), n)) for n in range(46)]
    pages += [(100 + n, f"https://a.example/copy{n}", pages[0][2]) for n in range(300)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[n] == f"{story(n)}\nMore {n}" for n in range(40))
    assert all(found[n] == story(n) for n in range(40, 46))
    assert all(found[100 + n] == found[0] for n in range(300))


def test_comments_and_forms_go_whatever_their_size(spark):
    talk = "<article class=comment><p>I also like tea, and my aunt does too.</p></article>" * 40  # made-up reader comments
    form = "<form><p>Tell us what you think of this story about tea, in your own words</p><label>Mail</label><input></form>" * 9
    body = ("<article><h1>Tea {0}</h1><p>Story {0}</p>{1}<div id=comments>{2}</div></article>", "<article><p>Story {0}</p>{1}</article><section class='reader-comments'>{2}</section>", "<div class=story><p>Story {0}</p>{1}</div><section id=commentSection>{2}</section>")
    pages = [(n, f"https://{n % 3}.example/{n}", f"<body><nav>Menu</nav>{body[n % 3]}</body>".format(n, form, talk)) for n in range(24)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {n: f"Tea {n}\nStory {n}" if n % 3 == 0 else f"Story {n}" for n in range(24)}
    whole = "<form action=/><header>Shop</header><div class=x><p>All pages lie in a form</p></div></form><div>Imprint</div>"
    assert main_text(whole) == "All pages lie in a form\nImprint"


def test_long_deep_and_broken_pages():
    story = "".join(f"<p>Line {n}<ul><li>a<li>b</ul>" if n % 3 else f"<h2>Part {n}</h2>" for n in range(20_000))
    assert main_text(f"<article>{story}</article>").count("\n") == 13_333 * 3 + 6_667 - 1
    assert main_text("<div>" * 30_000 + "Deep" + "</div>" * 30_000 + "<p>End") == "Deep\nEnd"
    assert main_text("</p></div>< a <p class='x>Tea") == "< a Tea"


def test_matches_of_trees_equal_brute_force():
    """The largest match of random trees, found by trying every pair of first subtrees."""
    draw = random.Random(4)

    def outline(depth):
        return " ".join("#" if depth == 0 or draw.random() < 0.4 else f"{draw.choice('pq')} {outline(depth - 1)} )".replace("  ", " ") for _ in range(draw.randrange(1, 5)))

    def best(left, right):
        if not left or not right:
            return 0
        both = 1 + best(left[0].children, right[0].children) + best(left[1:], right[1:]) if left[0].label == right[0].label else 0
        return max(both, best(left[1:], right), best(left, right[1:]))

    for _ in range(150):
        one, other = outline(2), outline(2)
        shapes = {}
        a, b = tree(one, shapes), tree(other, shapes)
        assert Matcher().size(a, b) == 1 + best(a.children, b.children)
        matched, parts = 0, [(a, b)]
        while parts:
            a, b = parts.pop()
            matched += 1
            parts += Matcher().pairs(a.children, b.children)
        assert matched == Matcher().size(tree(one, shapes), tree(other, shapes))
        slots = [n for n in matching_texts(one, other) if n >= 0]
        assert slots == sorted(set(slots))
    assert matching_texts("p # ) div # p # ) )", "div # ) p # )") in ([-1, 0, -1], [0, -1, -1], [1, -1, -1])


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    rows = [(n, draw.integers(-3, 4, 8).astype(float).tolist()) for n in range(300)]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8), (None, [1.0] * 8)]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    vectors = np.array([v for _, v in rows]) * 256
    expected = []
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = [n for n in np.lexsort((np.arange(300), -scores)) if n != q][:5]
        expected += [(q, rank, n, int(scores[n])) for rank, n in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
