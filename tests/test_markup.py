"""The HTML reader: element lookups and node text, without Spark."""

from shelfline.functions import markup

PRODUCT = """<span id="productTitle"> Slim 32&quot; leg, blue </span>
<a id="bylineInfo">Visit the Northpeak Store</a>
<span class="a-icon-alt">4.5 out of 5 stars</span>
<span class="a-price-symbol">$</span>
<span class="a-price-whole">29<span class="a-price-decimal">.</span></span>
<span class="a-price-fraction">99</span>
<span class="selection">Blue</span>
<div class="product-facts-detail">
  <div class="a-col-left"><span class="a-color-base">Fabric type</span></div>
  <div class="a-col-right"><span class="a-color-base">100% Cotton</span></div>
</div>
<h3>About this item</h3>
<ul>
  <li><span class="a-list-item">Soft</span></li>
  <li><span class="a-list-item"> </span></li>
  <li><span class="a-list-item">Warm</span></li>
</ul>
<img id="landingImage" data-old-hires="" src="https://img.example.com/1.jpg">"""

LISTING = """<a class="a-link-normal s-no-outline" href="/Slim-Jean/dp/B000000001/ref=sr_1_1?k=jeans">a</a>
<a class="s-no-outline extra a-link-normal" href="/Slim-Jean/dp/B000000001/ref=sr_1_9">duplicate</a>
<a class="a-link-normal s-no-outline" href="/stores/page/1">not a product</a>
<a class="a-link-normal s-no-outline">no href</a>
<a class="a-link-normal" href="/Other/dp/B000000009">wrong class</a>
<a class="s-pagination-next" href="/s?page=2">Next</a>"""


def test_product_targets():
    r = markup.read_product(PRODUCT)
    assert r["title_raw"] == 'Slim 32" leg, blue'
    assert (r["price_whole"], r["price_fraction"], r["price_symbol"]) == ("29.", "99", "$")
    assert r["rating_raw"] == "4.5 out of 5 stars"
    assert r["brand_raw"] == "Visit the Northpeak Store"
    assert r["color_raw"] == "Blue"
    assert r["fact_pairs"] == [{"label": "Fabric type", "value": "100% Cotton"}]
    assert r["bullets"] == ["Soft", "", "Warm"]
    assert (r["image_hires"], r["image_src"], r["image_dynamic"]) == ("", "https://img.example.com/1.jpg", None)


def test_listing_anchors_and_next():
    r = markup.read_listing(LISTING)
    assert r["hrefs"] == [
        "/Slim-Jean/dp/B000000001/ref=sr_1_1?k=jeans",
        "/Slim-Jean/dp/B000000001/ref=sr_1_9",
        "/stores/page/1",
        None,
    ]
    assert r["has_next"] is True


def test_next_link_rules():
    assert not markup.read_listing('<a class="s-pagination-next s-pagination-disabled">Next</a>')["has_next"]
    assert not markup.read_listing('<span class="s-pagination-next">Next</span>')["has_next"]
    assert markup.read_listing(
        '<a class="s-pagination-next s-pagination-disabled">x</a><a class="s-pagination-next">y</a>'
    )["has_next"]


def test_node_text_joins_stripped_text_nodes():
    tree = markup.parse("<p><b>Slim</b> Fit <!-- c --> ‎X<script>var a='<b>no</b>';</script></p>")
    p = [e for e in tree.elements if e.tag == "p"][0]
    assert markup.node_text(p) == "SlimFit‎X"


def test_scripts_comments_and_unclosed_elements():
    html = (
        '<script>var s="<span id=\\"productTitle\\">x</span>";</script><!-- <span id="productTitle">c</span> -->'
        '<div><span id="productTitle"><i>Real</div><span class="a-icon-alt">5 stars</span>'
    )
    r = markup.read_product(html)
    assert r["title_raw"] == "Real"
    # The unclosed span ended with its parent div, so the rating span is not inside the title.
    assert r["rating_raw"] == "5 stars"
    assert markup.has_title_element(html)
    assert not markup.has_title_element('<script>x="<span id=productTitle>"</script><p>productTitle</p>')


def test_empty_and_absent_elements():
    r = markup.read_product('<span id="productTitle"></span><span class="a-icon-alt"></span>')
    assert r["title_raw"] == "" and r["rating_raw"] == ""
    r = markup.read_product("<p>challenge</p>")
    assert r["title_raw"] is None and r["bullets"] is None and r["fact_pairs"] == []


def test_about_list_prefers_heading_and_does_not_fall_back():
    html = (
        '<div id="feature-bullets"><ul><li><span class="a-list-item">FB</span></li></ul></div>'
        "<div><h3>About this item</h3><ul></ul></div>"
    )
    assert markup.read_product(html)["bullets"] == []
    html2 = '<div id="feature-bullets"><ul><li><span class="a-list-item">FB</span></li></ul></div>'
    assert markup.read_product(html2)["bullets"] == ["FB"]


def test_fact_rows_need_both_sides_and_keep_order():
    row = '<div class="product-facts-detail"><div class="a-col-left"><span class="a-color-base">{}</span></div>{}</div>'
    right = '<div class="a-col-right"><span class="a-color-base">{}</span></div>'
    html = row.format("A", right.format("1")) + row.format("B", "") + row.format("A", right.format("3"))
    assert markup.read_product(html)["fact_pairs"] == [{"label": "A", "value": "1"}, {"label": "A", "value": "3"}]


def test_color_takes_first_of_either_selector():
    html = '<b id="inline-twister-expanded-dimension-text-color_name">Navy</b><span class="selection">Blue</span>'
    assert markup.read_product(html)["color_raw"] == "Navy"


def test_interstitial_buttons_collapse_whitespace():
    html = '<button class="a-button-text x" type="button">Continue\n   shopping</button><button class="b">Continue shopping</button>'
    buttons = markup.read_product(html)["buttons"]
    assert buttons == [{"css_class": "a-button-text x", "text": "Continue shopping", "alt": None}]


def test_entities_in_attributes_are_decoded():
    html = '<img id="imgTag" data-a-dynamic-image="{&quot;z.jpg&quot;:[1,1],&quot;a.jpg&quot;:[9,9]}">'
    assert markup.read_product(html)["image_dynamic"] == '{"z.jpg":[1,1],"a.jpg":[9,9]}'
    assert markup.read_listing('<a class="a-link-normal s-no-outline" href="/x/dp/1?a=1&amp;b=2">x</a>')["hrefs"] == ["/x/dp/1?a=1&b=2"]


def test_apostrophe_in_unquoted_attribute():
    page = "<a title=Men's class='a-link-normal s-no-outline' href=/x/dp/1>it's</a><span id=productTitle>It's here</span>"
    assert markup.read_listing(page)["hrefs"] == ["/x/dp/1"]
    assert markup.read_title(page)["title_raw"] == "It's here"


def test_title_probe_agrees_with_the_title_reader():
    pages = [
        "<span id='product&#84;itle'>a</span>", "<!--><span id=productTitle>a</span>", "<!-- a --!><span id=productTitle>a</span>-->",
        "<p>productTitle</p>", "<span id=productTitle>", "<span title='id=productTitle'>", "",
    ]
    for page in pages:
        assert markup.has_title_element(page) == (markup.read_title(page)["title_raw"] is not None)


def test_unclosed_tags_are_read_quickly():
    import time

    start = time.process_time()
    markup.parse("<a " * 8000)
    assert time.process_time() - start < 1
