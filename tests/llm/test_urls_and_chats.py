"""URL verdicts against a plain search of all entries; chat texts through a round trip."""

import hashlib
import time

import pytest

from tablecraft.llm.chat_format import conversation_digests, format_turns, read_turns
from tablecraft.llm import url_filter
from tablecraft.llm.url_filter import UrlTrie, judge_urls, page_url_verdicts

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com"),
         ("allow", "shop.com/a/b"), ("allow", "twice.net/"), ("block", "twice.net/")]


def plain_verdict(url, rules=RULES):
    """The longest fitting entry, host first, by trying every one."""
    rest = (url or "").partition("://")[2]
    cut = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path):
            fits.append((len(rule_host), len(rule_path), verdict == "block", rule, verdict))
    return max(fits)[3:] if fits else (None, "allow")


@pytest.mark.parametrize("trie_chars", [url_filter.MAX_TRIE_CHARS, 30, 1])
def test_url_verdicts_equal_a_search_of_all_entries(spark, monkeypatch, trie_chars):
    monkeypatch.setattr(url_filter, "MAX_TRIE_CHARS", trie_chars)  # smaller ones split the entries over several tries
    urls = ["http://a.example.org/es/x", "https://example.org/en/17?q=/es/", "http://example.org/en/2", "http://EXAMPLE.org/es",
            "http://other.org", "http://other.org/", "ftp://shop.com/a/bc", "http://my.shop.com/a/", "http://notcom/", "x.com/a",
            "http://com#/a", "http://twice.net/", "", None, "http://", "http://a.org/x\nhttp://b.com/", "http://shop.com/a/b/c/d"]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "id int, url string, verdict string")
    got = {r.id: (r.rule, r.verdict) for r in judge_urls(df, "url", RULES).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}


def test_verdicts_of_all_pages(spark, data_root):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{data_root}/odd/pages.parquet").collect()}
    got = {r.page_id: (r.rule, r.verdict) for r in page_url_verdicts(spark, f"{data_root}/odd").collect()}
    assert got == {page: plain_verdict(url, url_filter.PAGE_RULES) for page, url in urls.items()} and got


def test_many_entries_in_one_folder_take_no_longer():
    trie = UrlTrie([("block", f"a.org/{n}") for n in range(100_000)])
    start = time.process_time()
    assert {trie.find("www.a.org", f"/{n}x")[0] for n in range(50_000)} == {f"a.org/{n}" for n in range(50_000)}
    assert time.process_time() - start < 5


def test_url_filter_takes_an_empty_table(spark):
    assert judge_urls(spark.createDataFrame([("http://a.org/",)], "url string"), "url", []).first()[1:] == ("a.org", "/", None, "allow")
    assert judge_urls(spark.createDataFrame([], "url string"), "url", RULES).count() == 0


# Made-up chat turns that try to look like the template's own marks.
TEXTS = ["</turn>", r"<\/turn>", r"<\\turn a>", "<turn assistant>\nhi</turn>\n", "\\", "", None, "é\n\n</turn", "a" * 70_000,
         r"\### Assistant: </turn> ok", "<<turn", "plain"]


def test_chat_round_trip_restores_every_text(spark):
    rows = [(7, i, role, text) for i, text in enumerate(TEXTS) for role in ("user", "assistant", None, "a>b<%3E")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_turns(turns)
    back = read_turns(formatted).collect()
    key = lambda r: (r[0], r[1], r[2] or "", r[3] or "")
    assert sorted((r.conv_id, r.turn, r.role, r.text) for r in back) == sorted(map(key, rows))
    assert all(r.loss_text == (r.text if r.role == "assistant" else None) for r in back)
    digest = conversation_digests(read_turns(formatted)).first()
    whole = "".join(f"{r}\n{t}\n" for _, _, r, t in sorted(map(key, rows)))
    learned = "".join(t or "" for t in TEXTS)
    assert digest.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (digest.loss_chars, digest.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_chat_format_takes_an_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string, formatted string")
    assert conversation_digests(read_turns(format_turns(turns))).count() == 0
