"""Entity pairs and rendered digests against plain-Python versions."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tidings.plans import news, newsletter, site


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pairs_share_as_many_headlines_as_counted_by_hand(spark, tables_root, tables):
    path = f"{tables_root}/{tables}"
    names = defaultdict(set)
    for r in news.entity_sentiments_job(spark, path).collect():
        names[r.category, r.text_id].add(r.entity_name)
    expected = Counter((c, *pair) for (c, _), own in names.items() for pair in combinations(sorted(own, key=str.encode), 2))
    found = news.entity_cooccurrence_job(spark, path).collect()
    assert {tuple(r)[:3]: r.headlines for r in found} == expected and len(found) == len(expected)


def test_digests_follow_the_outbox_and_the_entity_pages(spark, small_tables):
    pages = defaultdict(list)
    for r in site.entity_page_job(spark, small_tables).collect():
        pages[r.category, r.entity_name].append((r.side != "pos", r.text_id, r.text, r.url))
    outbox = {r.subscriber_id: r for r in newsletter.digest_outbox_job(spark, small_tables).collect()}
    digests = {r.subscriber_id: r for r in newsletter.digest_rendering_job(spark, small_tables).collect()}
    assert digests.keys() == outbox.keys() and outbox
    lines, category = [], None
    for t in next(iter(outbox.values())).topics:
        lines += [t.category] if t.category != category else []
        category = t.category
        lines += [f"{t.entity_name}: {t.positivity_score}% positive", *min(pages[t.category, t.entity_name])[2:]]
    text = "\n".join([*lines, "Unsubscribe: https://news.example/v1/newsletter/signup"])
    assert {r.digest_text for r in digests.values()} == {text}
