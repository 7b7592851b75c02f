"""Pages that real sites have: odd attributes, and elements nested without end.  All texts are made up."""

import tracemalloc

from recordflow.llm.page_blocks import page_blocks


def test_an_attribute_with_the_name_of_the_label(spark):
    page = '<body><script data-main="scripts/main" src="require.js"></script><div data-main>One</div><p data-main="">Two</p></body>'
    assert [b.text for b in page_blocks(page)] == ["One", "Two"]


def test_deep_nesting_takes_little_memory():
    tracemalloc.start()
    blocks = page_blocks("<div>" * 100_000 + "text" + "</div>" * 100_000 + "<p>after")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [b.text for b in blocks] == ["text", "after"] and peak < 100_000_000
