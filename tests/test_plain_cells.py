"""Tests for the fast path that parses consecutive plain table cells in one step. All markup is synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from moundcast.sources import html_tables

HTML_FRAGMENTS = [
    *"<table> </table> <tr> </tr> <td> </td> <th> </th> <td>1</td> <td></td> <th>H</th> <td>&amp;</td>".split(),
    *"<!-- --> <script> </script> <style/> <b> x".split(),
    "<td> a\n b </td>",
    "<td colspan=2>",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_cells_parse_identically_with_and_without_attributes(fragments):
    page = f"<table><tr>{''.join(fragments)}--></script>"
    page_with_attributes = page.replace("<td>", "<td id=1>").replace(
        "<th>", "<th id=1>"
    )
    assert html_tables.read_tables(page) == html_tables.read_tables(
        page_with_attributes
    )


def test_plain_cells_bypass_start_tag_handler(monkeypatch):
    parser_cls = html_tables._TableParser
    handled_tags = []
    original_handler = parser_cls.handle_starttag
    monkeypatch.setattr(
        parser_cls,
        "handle_starttag",
        lambda self, tag, attrs: handled_tags.append(tag)
        or original_handler(self, tag, attrs),
    )
    assert html_tables.read_tables("<table><tr>" + "<td>7</td>" * 9) == [
        (None, [[("7", 1)] * 9])
    ]
    assert handled_tags == ["table", "tr"]
