"""What counts as a readable page."""

from playlog.sources.pages import parse_pages

BODIES = {
    '{"items":[]}': (True, 0),
    '{"items":[]} trailing': (False, None),
    "[]": (True, 0),
    "123": (True, 0),
    '{"items":[{"pl': (False, None),
    "": (False, None),
    '{"items":[],"a":1,"a":2}': (True, 0),
    '{"items":[]}],[': (False, None),
    '{"items":[]},{"items":[]}': (False, None),
    '{"items":[]},5]': (False, None),
    '{"items":[{"played_at":"x","track":{"name":"n","artists":{"name":"o"}}},{"played_at":"y"}]}': (True, 2),
}


def test_only_text_that_is_not_json_is_invalid(spark):
    pages = parse_pages(spark.createDataFrame(list(enumerate(BODIES)), "page_id int, body string"))
    found = [(r.valid_json, None if r["items"] is None else len(r["items"])) for r in pages.orderBy("page_id").collect()]
    assert found == list(BODIES.values())


def test_an_odd_field_costs_no_other_field(spark):
    body = list(BODIES)[-1]
    items = parse_pages(spark.createDataFrame([(1, body)], "page_id int, body string")).first()["items"]
    assert items[0].track.name == "n" and items[1].played_at == "y"
