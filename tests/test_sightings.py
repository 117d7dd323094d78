"""Listing freshness and nested pages on hand-made rows."""

from datetime import date, datetime, timedelta

from jobmart.operators.sightings import listing_freshness
from jobmart.sources.html_text import parse, text_of


def test_listing_freshness(spark):
    start = datetime(2023, 5, 2, 5, 0)  # still 1 May in the business zone

    def seen(listing, number, opened=None):
        at = start + timedelta(hours=3 * (number - 1))
        return "s", number, at, listing, opened and at + timedelta(hours=opened)

    rows = [seen(1, 1), seen(1, 2, 1), seen(1, 3, 5), seen(2, 1), seen(2, 1), seen(2, 2), seen(3, 1), seen(3, 3), seen(4, 1), seen(5, 2)]
    table = spark.createDataFrame(rows, "search_code string, round_no int, seen_at timestamp, listing_id long, opened_at timestamp")
    found = {r.day: tuple(r)[2:] for r in listing_freshness(table).collect()}
    assert found == {date(2023, 5, 1): (4, 1, 2, 1, 4.0, 1.5), date(2023, 5, 2): (1, 0, 1, 0, None, 0.0)}


def test_text_of_deeply_nested_tags():
    page = parse("<div>one" + "<b>" * 5000 + "two<p>three</p>" + "<div>" * 5000 + "four")
    assert text_of(page) == "onetwo\nthree\nfour"


def test_crawl_loss_against_a_plain_count(spark):
    """Made-up rounds every five hours over four days, with the clock change of March 2024 in between."""
    import datetime as dt
    import random
    from collections import defaultdict
    from zoneinfo import ZoneInfo

    from jobmart.operators.sightings import daily_crawl_loss

    draw, rows = random.Random(3), []
    for search, begin in (("a", dt.datetime(2024, 3, 9, 1)), ("b", dt.datetime(2024, 1, 1, 12, 30))):
        for number in range(1, 20):
            for listing in draw.sample(range(40), draw.randint(1, 12)) * 2:
                seen = begin + dt.timedelta(hours=5 * number, minutes=draw.randint(0, 50))
                rows.append((search, number, seen, listing))
    table = spark.createDataFrame(rows, "search_code string, round_no int, seen_at timestamp_ntz, listing_id long")
    found = {(r.search_code, r.crawl_hour): tuple(r)[2:] for r in daily_crawl_loss(table.withColumn("seen_at", table.seen_at.cast("timestamp"))).collect()}

    began, shown, first = {}, defaultdict(set), {}
    for search, number, seen, listing in rows:
        began[search, number] = min(seen, began.get((search, number), seen))
        shown[search, number].add(listing)
        first[search, listing] = min(number, first.get((search, listing), number))
    hours = defaultdict(list)
    for (search, number), at in began.items():
        hours[search, at.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/Los_Angeles")).hour].append(number)
    assert found.keys() == hours.keys()
    for (search, hour), numbers in hours.items():
        appear = {i for (s, i), n in first.items() if s == search and min(numbers) <= n <= max(numbers)}
        missed = appear - set().union(*(shown[search, n] for n in numbers))
        assert found[search, hour] == (len(numbers), len(appear), len(missed), len(missed) / len(appear) if appear else None)
