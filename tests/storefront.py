"""A tiny storefront rendered as HTML for tests (all content is made up for the tests).

``listing_page`` and ``product_page`` write the least markup the catalogue
selectors need; ``captures`` turns pages into page_captures rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shelfscan import schemas

PREFIX = "https://shop.example/productpage."
LISTING_URL = "https://shop.example/listing.html"


def product_url(code: str) -> str:
    return f"{PREFIX}{code}.html"


@dataclass
class Product:
    code: str
    headline: str | None
    price: str | None
    swatches: list[tuple[str, str]]  # (code, colour) of the other variants, inactive
    own_colour: str | None  # None: the page omits its own swatch
    blocks: list[tuple[str, list[str]]] = field(default_factory=list)


def listing_page(cards: list[tuple[str, str, str, str | None]], ul_class: str = "products-listing small") -> str:
    """cards: (code, category, name, regular price or None)."""
    items = []
    for code, cat, name, price in cards:
        price_html = f'<span class="price regular">{price}</span>' if price is not None else \
            '<span class="price sale">$1.00</span>'
        items.append(f'<li><article class="hm-product-item" data-articlecode="{code}" data-category="{cat}">'
                     f'<a class="link">{name}</a>{price_html}</article></li>')
    return (f'<html><body><div class="filters"><a class="link" href="#">Sort</a></div>'
            f'<ul class="{ul_class}">\n' + "\n".join(items) + "\n</ul></body></html>")


def product_page(p: Product) -> str:
    parts = ["<html><head><script>var x = \"</p>\";</script></head><body>"]
    if p.headline is not None:
        parts.append(f'<h1 class="primary product-item-headline">{p.headline}</h1>')
    if p.price is not None:
        parts.append(f'<div><span class="price-value">\n{p.price}\n</span></div>')
    parts.append("<ul>")
    for code, colour in p.swatches:
        parts.append(f'<li><a class="filter-option miniature" data-articlecode="{code}" data-color="{colour}"></a></li>')
    if p.own_colour is not None:
        parts.append(f'<li><a class="filter-option miniature active" data-articlecode="{p.code}" '
                     f'data-color="{p.own_colour}"></a></li>')
    parts.append("</ul><!-- description --><dl>")
    for label, values in p.blocks:
        dds = "\n".join(f"<dd>{v}</dd>" for v in values)
        parts.append(f'<div class="pdp-description-list-item">\n<dt>{label}</dt>\n{dds}\n</div>')
    parts.append("</dl></body></html>")
    return "\n".join(parts)


def captures(spark: SparkSession, pages: list[tuple[str, str, str]], start_id: int = 1) -> DataFrame:
    """pages: (stamp, url, html) -> page_captures rows."""
    rows = [(start_id + i, stamp, url, html) for i, (stamp, url, html) in enumerate(pages)]
    return spark.createDataFrame(rows, schemas.PAGE_CAPTURES)


A = Product("0100001001", "Slim Tapered Cropped Jeans", "$19.99", [("0100001002", "Black/Washed")],
            "Light denim blue",
            [("Fit", ["Slim fit"]),
             ("Composition", ["Shell: Cotton 98%, Spandex 2%", "Pocket lining: Polyester 65%, Cotton 35%"]),
             ("Art. No.", ["0100001001"]),
             ("Size", ["The model is 189cm and wears a size 32/34"])])
B = Product("0100001002", "Slim Tapered Cropped Jeans", "$24.99", [("0100001001", "Light denim blue")],
            "Black/Washed",
            [("Fit", ["Slim fit"]),
             ("Composition", ["Cotton 90%, Elasterell-P 8%, Spandex 2%"]),
             ("Art. No.", ["0100001002"]),
             ("More sustainable materials", ["Recycled cotton 20%", "Recycled polyester 5%"])])
C = Product("0200002001", "Flexfit® Skinny Jeans", "$39.99", [], "Dark gray",
            [("Fit", ["Skinny fit"]),
             ("Composition", ["Lyocell 50%, Polyester 30%, Cotton 19%, Spandex 1%"]),
             ("Art. No.", ["0200002001"]),
             ("Product safety", ["Keep away from fire"]),
             ("Size", ["The model is 183cm and wears a size M"])])
D = Product("0300003001", "Loose Jeans", "$29.99", [], None,
            [("Fit", ["Loose fit"]), ("Composition", ["Cotton 100%"]), ("Art. No.", ["0300003001"])])

GOLDEN_STAMP = "2024-01-01 09:30"


def golden_pages(stamp: str = GOLDEN_STAMP) -> list[tuple[str, str, str]]:
    listing = listing_page([(p.code, "men_jeans", p.headline, p.price) for p in (A, B, C, D)])
    return [(stamp, LISTING_URL, listing)] + [(stamp, product_url(p.code), product_page(p)) for p in (A, B, C, D)]


GOLDEN_HISTORY = [
    ("0100001001", "0100001", "001", "slim_tapered_cropped", "light_denim_blue", "slim_fit", 19.99, "189", "32/34",
     98, 65, 2, 0),
    ("0100001002", "0100001", "002", "slim_tapered_cropped", "black_washed", "slim_fit", 24.99, None, None,
     90, 0, 2, 8),
    ("0200002001", "0200002", "001", "flexfit", "dark_gray", "skinny_fit", 39.99, "183", None, 0, 30, 0, 0),
]
