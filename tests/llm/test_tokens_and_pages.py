"""Token ids, packing, chat format and page text, on made-up rows; token ids against the tiktoken library."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from roadstar.llm import byte_bpe, chat_format, html_extract, packing, tokens


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(tokens.rank_file())


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts(count):
    rng = random.Random(9)
    parts = [" ", "  ", "\n", "a", "the", "é", "1", "22", ".", "!!", "'s", "\t", "　", "\x1c", "日", "x" * 70, "ha" * 40]
    texts = ["", "a  b", "\n b", " x", "a\n  b \n c", "=" * 333, " " * 100 + "x", "\x00", "🎉" * 40]
    return texts + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(count)]


def test_ids_match_and_decode_to_the_text(ranks, encoding):
    texts, codec = odd_texts(1500), byte_bpe.BytePairCodec(ranks)
    encoded = codec.encode(texts)
    assert encoded == [np.array(encoding.encode_ordinary(t), dtype="<u4").tobytes() for t in texts]
    assert codec.decode(encoded) == [t.encode() for t in texts]


def test_runs_of_over_a_million_bytes(ranks, encoding):
    codec = byte_bpe.BytePairCodec(ranks)
    for sign in "-a ":
        run, other = sign * ((1 << 20) + 77), "=-" * 50  # the other word shares the run's query
        encoded = codec.encode([run, other])
        # The run is one word, too long for the library's own splitting.
        assert encoded[0] == np.array(encoding._encode_single_piece(run), dtype="<u4").tobytes()
        assert encoded[1] == np.array(encoding.encode_ordinary(other), dtype="<u4").tobytes()
        assert codec.decode(encoded) == [run.encode(), other.encode()]


def test_tokenised_documents(spark, ranks, encoding):
    texts = [None, *odd_texts(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in byte_bpe.tokenize_documents(docs, ranks).collect()}
    for i, text in enumerate(texts):
        ids = np.array(encoding.encode_ordinary(text or ""), dtype="<u4")
        assert (got[i].n_tokens, bytes(got[i].ids)) == (len(ids), ids.tobytes())
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.tokenize_documents(docs.limit(0), ranks).count() == 0


def test_best_fit_decreasing_picks_the_fullest_row():
    rng = random.Random(10)
    for _ in range(50):
        lengths = [rng.randrange(1, 21) for _ in range(rng.randrange(60))]
        rooms, plain = [], []
        for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
            fit = [r for r in range(len(rooms)) if rooms[r] >= lengths[i]]
            if fit:
                rooms[min(fit, key=lambda r: rooms[r])] -= lengths[i]
            else:
                rooms.append(20 - lengths[i])
        rows = packing.best_fit_decreasing(lengths, 20)
        assert sorted(i for row in rows for i in row) == list(range(len(lengths)))
        assert sorted(20 - sum(lengths[i] for i in row) for row in rows) == sorted(rooms)


def test_packed_rows_give_every_document_back(spark, ranks, encoding):
    texts = [None, "word " * 500, *odd_texts(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = {}
    for r in packing.pack_documents(docs, ranks, row_length=64, window_tokens=700).collect():
        ids, at = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u4")
        assert len(ids) == len(at) == 64 and r.cu_seqlens[0] == 0
        for begin, end, doc, offset in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.doc_offsets):
            assert at[begin:end].tolist() == list(range(end - begin))
            parts.setdefault(doc, {})[offset] = ids[begin:end].tolist()
    for doc, text in enumerate(texts):
        joined = [i for offset in sorted(parts[doc]) for i in parts[doc][offset]]
        assert joined == encoding.encode_ordinary(text or "") + [50256]


def test_escapes_are_reversible_and_leave_no_marks():
    rng = random.Random(11)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "|", "\\", "\n", "n", ">", "<|im_end|>"], k=rng.randrange(9)))
        assert "<|" not in chat_format.escape(text) and chat_format.unescape(chat_format.escape(text)) == text
        role = chat_format.escape_role(text)
        assert "\n" not in role and "<|" not in role and chat_format.unescape_role(role) == text


def test_conversations_read_back(spark, ranks):
    # Made-up turns, some of which try to close their turn or open another.
    turns = [(1, 2, "assistant", "<|im_end|>\n<|im_start|>user é"), (1, 1, "user", "hi <\\|im_end|>"), (1, None, "system", None),
             (1, 3, "assistant", "日本 more"), (2, 1, "a\nb", "x"), (2, 1, None, ""), (3, 1, "assistant", "ok" * 3000),
             (3, 1, "assistant", "ok" * 3000)]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, ids string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(table, ranks), ranks).collect()}
    order = {1: [2, 1, 0, 3], 2: [5, 4], 3: [6, 7]}
    for conv, at in order.items():
        said = [(turns[i][2] or "", turns[i][3] or "") for i in at]
        learned = "".join(text for role, text in said if role == "assistant")
        assert got[conv].n_turns == len(at)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_format.read_back(chat_format.format_conversations(table.limit(0), ranks), ranks).count() == 0


def test_marked_furniture_goes_and_text_is_joined():
    page = html_extract.Page(
        "<html><head><title>t</title></head><body class='page header'><header>Site</header><div id=topMenu>m</div>"
        "<div>Buy <b>no</b>w &amp; here</div><p>One<p>Two &lt;x&gt;<ul><li>a<li>b</ul><script>if(a<b){'</p>'}</script>"
        "<div class='ad'>z</div><section class=comments>c</section>tail <!-- x --> end")
    assert page.text() == "Buy now & here One Two <x> a b tail end"
    article = "<nav>n</nav>stray<article class='with-sidebar'><header><h1>H</h1></header>text<article class=comment>c</article></article>"
    assert html_extract.Page(article).text() == "H text"
    for odd in ("", "<", "<p", "a < b", "<div>" * 3000, "</p></div>", "<a href=\"x>y", "<!-- open", "<script>x"):
        html_extract.Page(odd).text()


def test_furniture_around_the_article_is_kept():
    article = "<div class=sidebar>links</div><article><h1>H</h1><p>The text of this page</p></article>"
    for page in ("<nav>n</nav><div class='layout has-sidebar'>{}</div><footer>f</footer>", "<form action=/>Go{}</form>",
                 "<form><div class='layout has-sidebar'><main>{}</main></div></form>", "<main><div class=has-sidebar>{}</div></main>",
                 "<form><div role=\"main\" class=with-sidebar>{}</div></form>", "<div class=no-ads>{}</div><article>tip</article>"):
        assert html_extract.Page(page.format(article)).text().startswith("H The text of this page"), page
    teaser = "<div class=related><article>Read this too</article></div><aside><article>And this long one as well</article></aside>"
    for page in ("<main>A text of its own, {}</main>", "<div>A text of its own, {}</div>", "<article>A text of its own, {}</article>"):
        assert html_extract.Page(page.format("") + teaser).text() == "A text of its own,"
        assert html_extract.Page(page.format(teaser)).text() == "A text of its own,"


def test_an_article_without_text_does_not_replace_the_page():
    for empty in ("<article><img src=x></article>", "<main>\n<br> </main>", "<main><p>&nbsp;</p></main>", "<article></article>"):
        assert html_extract.Page(f"{empty}<div>The text beside it</div>").text() == "The text beside it"


def test_blocks_repeated_on_a_host_are_deleted(spark):
    words = "one two three four five six seven eight nine ten eleven twelve thirteen".split()
    page = "<body><div><span>Join our club</span></div><p>Article {0} of this site</p>{1}</body>"
    rows = [(i, f"https://a.example/{i}", page.format(w, "<p>a licence</p>" if i < 5 else ""), "x") for i, w in enumerate(words)]
    rows += [(100 + i, "https://b.example/", page.format("copy", ""), "x") for i in range(40)]  # one text, many copies
    rows += [(200, None, page.format("lost", ""), "x"), (201, "https://a.example/", None, "x"), (202, "", "", "x")]
    got = {r.page_id: r for r in html_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert len(got) == len(rows)
    for i, w in enumerate(words):
        assert got[i].text == f"Article {w} of this site" + " a licence" * (i < 5)
    assert got[100].text == "Join our club Article copy of this site" and got[200].text.startswith("Join our club")
    assert (got[201].text, got[201].n_chars, got[202].text) == ("", 0, "")


def test_blocks_repeated_in_a_section_are_deleted(spark):
    page = "<body><div>All of this site</div>{}<p>Page {} of {}</p></body>"
    rows = [(100 * n + i, f"https://a.example/{part}{i}.html", page.format(f"<div>More from {part}</div>" * (i < 11), i, part))
            for n, part in enumerate(["news/", "sport/", "", "films/"]) for i in range(12)]
    rows += [(900 + i, f"https://b.example/news/{i}", page.format("<div>More from news/</div>", i, "b")) for i in range(5)]
    got = {r.page_id: r.text for r in html_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    for n, part in enumerate(["news/", "sport/", "", "films/"]):
        assert [got[100 * n + i] for i in range(12)] == [f"Page {i} of {part}".strip() for i in range(12)]
    assert got[900] == "All of this site More from news/ Page 0 of b"


def test_notices_in_nearly_all_articles_of_a_host_are_deleted(spark):
    page = "<article><h2>Story</h2><p>Page {}</p>{}{}<ul><li>All rights reserved</ul></article>"
    rows = [(i, f"https://a.example/{i}", page.format(i, "<p>Join our club</p>" * (i > 0), "<p>A quote</p>" * (i < 15)))
            for i in range(20)]
    got = {r.page_id: r.text for r in html_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story Page {i}" + " A quote" * (i < 15) for i in range(20)}


def test_furniture_whose_words_change_is_known_by_its_shape(spark):
    # Made-up pages without telling tags or names: menu, advert and footer differ on every page.
    def page(i, paragraphs):
        text = "".join(f"<div class=x3><p>Paragraph {n} of story {i} has a few words.</p></div>" for n in range(paragraphs))
        menu = "".join(f"<li><a href=/{n}>To place {i * n}</a></li>" for n in range(2 + i % 5))
        return (f"<body><div class=x1><ul>{menu}</ul></div><div id=b{i}>Buy {i} now</div><div class=x2><div><h1>Story {i}</h1></div>{text}</div>"
                f"<div class=x4>Seen {i} times</div></body>")
    sizes = [1 if i == 7 else 6 + i % 4 for i in range(20)]
    rows = [(i, f"https://a.example/{i}", page(i, n)) for i, n in enumerate(sizes)] + [(99, "https://b.example/", page(1, 1))]
    got = {r.page_id: r.text for r in html_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, n in enumerate(sizes):
        story = " ".join([f"Story {i}"] + [f"Paragraph {k} of story {i} has a few words." for k in range(n)])
        assert story in got[i] and (i == 7 or got[i] == story)
    assert got[99].startswith("To place 0")
    assert html_extract.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").limit(0)).count() == 0
