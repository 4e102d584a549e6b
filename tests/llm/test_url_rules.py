"""Url verdicts, compared with a test of every rule on every url."""

import random
import re

from hotgrid.llm import url_rules as U


def brute(url, rules):
    rest = url.partition("://")[2] if url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if None not in r and (host == r[0] or host.endswith("." + r[0]) or r[0] == "") and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_equals_every_rule_on_every_url(spark):
    rng = random.Random(8)
    labels, paths = ["net", "example", "blog", "a", "é", "Net"], ["/", "/en/", "/en/x/", "", "/e", "/en"]
    host = lambda n: ".".join(rng.choice(labels) for _ in range(n))
    rules = {(host(rng.randint(1, 3)).lower(), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(40)}
    rules = [(*k, v) for k, v in rules.items()] + [(None, "/", "block"), ("a", None, "block"), ("", "/en/x/", "block")]
    urls = [None, "", "nothing", "http://", "://a/en/?b#c", "x://y://net/en/", "http://net?/en/", "http://a\n.net/en/\n/x"]
    urls += [f"https://{host(rng.randint(1, 4))}{rng.choice(paths)}{rng.choice(['', '12', '?q=/en/', '#top'])}" for _ in range(300)]
    urls += ["http://blog.example.net/en/1"] * 200
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = U.judge_urls(pages, table).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == brute(r.row.url, rules), r.row.url
    assert {r.verdict for r in U.judge_urls(pages, table.limit(0), otherwise="block").collect()} == {"block"}
    assert U.judge_urls(pages.limit(0), table).count() == 0
