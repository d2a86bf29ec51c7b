"""Site profile: everything the catalogue jobs know about one storefront.

Selectors, URL shapes, description labels, text patterns and material rules are
configuration, so a new storefront (or a changed page layout) is a new profile,
not new code. ``DEFAULT`` describes the menswear storefront the jobs were
written for.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from shelfscan.functions.markup import Selector

LISTING_CONTAINER = ("ul", "products-listing small")

# Every element the catalogue jobs read from a page, answered in one parse pass.
PAGE_SELECTORS: tuple[Selector, ...] = (
    Selector("listing", "ul", "products-listing small", attrs=(), text=False, first=True),
    Selector("cards", "article", "hm-product-item", within=LISTING_CONTAINER,
             attrs=("data-articlecode", "data-category"), text=False),
    Selector("names", "a", "link", within=LISTING_CONTAINER, attrs=()),
    Selector("prices", "span", "price regular", within=LISTING_CONTAINER, attrs=()),
    Selector("headline", "h1", "primary product-item-headline", attrs=(), first=True),
    Selector("price_value", "span", "price-value", attrs=(), first=True),
    Selector("swatches", "a", "filter-option miniature",
             attrs=("data-articlecode", "data-color"), text=False),
    Selector("swatches_active", "a", "filter-option miniature active",
             attrs=("data-articlecode", "data-color"), text=False),
    Selector("blocks", "div", "pdp-description-list-item", attrs=()),
)


@dataclass(frozen=True)
class Material:
    """A tracked material: the text to look for and the zero-based composition slots searched."""

    column: str
    needle: str
    # Comma-separated parts to search, in this order; None searches every part.
    slots: tuple[int, ...] | None


@dataclass(frozen=True)
class SiteProfile:
    selectors: tuple[Selector, ...] = PAGE_SELECTORS
    # Product page URL = prefix + article code + suffix.
    product_url_prefix: str = "https://shop.example/productpage."
    product_url_suffix: str = ".html"
    # A captured URL is a listing page when it ends with this text.
    listing_url_suffix: str = "/listing.html"
    # A captured URL is a product page when it contains this text.
    product_url_marker: str = "/productpage."
    # Description labels as written on the page, and the raw column each fills.
    labels: tuple[tuple[str, str], ...] = (
        ("Fit", "fit"),
        ("Composition", "composition"),
        ("Art. No.", "product_id"),
        ("Product safety", "product_safety"),
        ("Size", "size"),
    )
    # Labels the job knows but drops.
    dropped_labels: tuple[str, ...] = ("More sustainable materials",)
    # Part labels removed from compositions, in this order, case-sensitively.
    part_labels: tuple[str, ...] = ("Pocket lining: ", "Shell: ", "Lining: ", "Pocket: ")
    # Short product name: the first run of up to three words of the headline.
    name_pattern: str = r"[\p{L}\p{N}_]+ ?[\p{L}\p{N}_]+ ?[\p{L}\p{N}_]+"
    # First price-like token of the price element.
    price_pattern: str = r"(?U)\S\d+\.?\d+"
    # Model height and size worn.
    size_number_pattern: str = r"\d{3}cm"
    size_model_pattern: str = r"\d+/\d+"
    # Tracked materials and the composition slots the job searches for each.
    materials: tuple[Material, ...] = field(default_factory=lambda: (
        Material("cotton", "Cotton", (0, 1)),
        Material("polyester", "Polyester", (0, 1)),
        Material("spandex", "Spandex", (0, 1, 2)),
        Material("elasterell", "Elasterell", (1,)),
    ))

    @property
    def label_columns(self) -> dict[str, str]:
        return dict(self.labels)

    @property
    def material_columns(self) -> list[str]:
        return [m.column for m in self.materials]

    def any_slot(self) -> "SiteProfile":
        """The same profile with every material searched in every part."""
        return replace(self, materials=tuple(Material(m.column, m.needle, None) for m in self.materials))


DEFAULT = SiteProfile()
