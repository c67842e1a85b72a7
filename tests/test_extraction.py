"""Listing pages to records, on markup written for the tests."""

import datetime as dt

import pyarrow as pa

from admitlake.operators import audit

# One listing entry made up for the test: marker row, badge row and comment row.
ENTRY = (
    '<tr><td><div class="tw-font-medium tw-text-gray-900 tw-text-sm">Example &amp; University</div></td>'
    '<td><div><span>Physics</span><span>PhD</span></div></td><td>Jun 02, 2026</td>'
    '<td>Accepted on May 27</td><td><a href="/result/{n}">open</a></td></tr>'
    '<tr><td><div class="tw-rounded-md">Fall 2026</div><div class="tw-rounded-md">American</div>'
    '<div class="tw-rounded-md">GPA 3.1</div><div class="tw-rounded-md">GRE Q 165</div>'
    '<div class="tw-rounded-md">GRE V 160</div><div class="tw-rounded-md">GPA 3.90</div></td></tr>'
    '<tr><td><p>Funded offer.</p></td></tr>'
)


def page(n_entries, start=1, extra=""):
    body = "".join(ENTRY.format(n=start + i) for i in range(n_entries))
    return ("<html><head><script>var s = '<tr><td>no</td></tr>';</script></head><body><!-- <tr> -->"
            f"<table><tr><th>header</th></tr>{extra}{body}</table></body></html>")


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(pid, url, dt.datetime(2026, 7, 1), html) for pid, url, html in rows],
        "page_id long, url string, fetched_at timestamp_ntz, html string")


def test_audit_urls(spark):
    pages = pages_df(spark, [(1, "https://a.example/survey/?page=1", ""), (2, "https://a.example/admin/x", ""),
                             (3, "https://b.example/x", ""), (4, "nohost/x", "")])
    rules = spark.createDataFrame(
        [("a.example", "User-agent: *\nDisallow: /admin/\nCrawl-delay: 2\n\nUser-agent: BadBot\nDisallow: /\n"),
         ("b.example", "<html>Not Found</html>")], "host string, robots_txt string")
    got = {(r.page_id, r.agent): (r.valid, r.allowed, r.crawl_delay, r.host_all_allowed)
           for r in audit.audit_urls(pages, rules, ["*", "BadBot"]).collect()}
    shuffled = {(r.page_id, r.agent): (r.valid, r.allowed, r.crawl_delay, r.host_all_allowed)
                for r in audit.audit_urls(pages, rules, ["*", "BadBot"], broadcast_bytes=0,
                                          broadcast_hosts=0).collect()}
    assert shuffled == got and len(got) == 8
    assert got[(1, "*")] == (True, True, 2.0, False)
    assert got[(2, "*")] == (True, False, 2.0, False)
    assert got[(1, "BadBot")] == (True, False, None, False)
    assert got[(3, "*")] == (True, True, None, True)
    assert got[(4, "*")] == (False, None, None, None)


def test_insert_paths_agree(spark):
    from admitlake.operators import loading
    from admitlake.operators.conform import to_applicants
    from tests.fixture_rows import landed, records

    stored = to_applicants(records(spark, [landed(1, "u/1"), landed(2, None)])).drop("landing_id")
    batch = to_applicants(records(spark, [landed(3, "u/1"), landed(4, "u/2"), landed(5, "u/2"), landed(6, None)]))
    a = loading.new_rows(stored, batch, ["landing_id"]).collect()
    b = loading.new_rows(stored, batch, ["landing_id"], broadcast_rows=0).collect()
    assert sorted(r.landing_id for r in a) == sorted(r.landing_id for r in b) == [4, 6]
