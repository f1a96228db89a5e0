"""Wine catalog definitions: columns, fixed vocabulary and row-level rules.

The catalog is populated from two sources. "ws" provides a listing (``ws_name``, the preferred name,
and ``ws_url``) and one food tag (``ws_paring``). "vv" provides a list of food tags
(``vv_parings``). The jobs derive the search key ``text_search`` and the JSON tag list ``pairing``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions import names, tags
from cellarsweep.functions.text import normalize_or_null, is_blank, null_if_blank
from cellarsweep.operators.selection import filter_id_range
from cellarsweep.operators.tags import merge_tags, tags_to_json
from cellarsweep.operators.vocabulary import InlineVocabulary, Vocabulary

NAME_COLUMNS = ("winery_name", "name", "ws_name")
TAG_COLUMNS = ("vv_parings", "ws_paring")
SOURCE_COLUMNS = (*NAME_COLUMNS, "ws_url", "deleted_at", *TAG_COLUMNS)
TEXT_COLUMNS = (*NAME_COLUMNS, "ws_url", "text_search", *TAG_COLUMNS, "pairing")

# Rows that match exactly on these columns form a duplicate group.
GROUP_KEY = ("winery_name", "ws_name", "ws_url")

# The fixed food vocabulary, as (source spelling, canonical label) pairs.
SYNONYMS = (
    ("Poultry", "Chicken and Turkey"),
    ("Beef", "Beef and Venison, Veal"),
    ("Veal", "Beef and Venison, Veal"),
    ("Beef and Venison", "Beef and Venison, Veal"),
    ("Game (deer, venison)", "Beef and Venison, Veal"),
    ("Cured Meat", "Cured meat"),
    ("Pasta", "Tomato-based Dishes"),
    ("Spicy food", "Chilis and Hot Spicy Foods"),
    ("Lean fish", "White Fish"),
    ("Rich fish (salmon, tuna etc)", "Meaty and Oily Fish"),
    ("Shellfish", "Shellfish, Crab and Lobster"),
    ("Goat's Milk Cheese", "Goats' Cheese and Feta"),
    ("Goat cheese", "Goats' Cheese and Feta"),
    ("Mature and hard cheese", "Manchego and Parmesan"),
    ("Cheddar", "Cheddar and Gruyere"),
    ("Gruyere", "Cheddar and Gruyere"),
    ("Blue cheese", "Blue Cheeses"),
    ("Mild and soft cheese", "Brie and Camembert"),
    ("Fruity desserts", "Fruit-based Desserts"),
)
# These tags describe an occasion rather than a food, so they are never stored.
STOP_TAGS = ("appetizers and snacks", "aperitif")

FIXED_VOCABULARY = InlineVocabulary.of(SYNONYMS, STOP_TAGS)

# Placeholder that legacy tools wrote into search keys for a missing name.
LEGACY_NULL = "None"


def products(catalog: DataFrame) -> DataFrame:
    """Return the rows that jobs process by default: ``id > 0``, including soft-deleted rows."""
    return filter_id_range(catalog, "id")


def composed_name(null_as: str = "") -> Column:
    """Concatenate the producer and product names."""
    return names.composed_name("winery_name", "name", null_as)


def preferred_or_composed_key(null_as: str = "") -> Column:
    """Return the preferred name, falling back to the composed name, without a uniqueness check."""
    return names.preferred_name_or_fallback("ws_name", composed_name(null_as))


def all_names_blank() -> Column:
    """Check whether all three name columns are blank, in which case no key can be derived."""
    return is_blank("winery_name") & is_blank("name") & is_blank("ws_name")


def source_tags() -> Column:
    """Combine the tags from both sources, without applying a vocabulary."""
    return tags.combine_source_tags(*TAG_COLUMNS)


def with_tags(
    df: DataFrame,
    vocabulary: Vocabulary = FIXED_VOCABULARY,
    key: str = "id",
    output: str = "tags",
    only_if: Column | bool = True,
) -> DataFrame:
    """Add the merged tag list to each row that satisfies ``only_if``."""
    return merge_tags(df, *TAG_COLUMNS, vocabulary, key, output, only_if)


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Recompute ``text_search`` and ``pairing`` from each row's own source columns."""
    keyed_df = df.withColumn("text_search", preferred_or_composed_key())
    return tags_to_json(
        with_tags(keyed_df, output="pairing"), "pairing", output="pairing"
    )


MATCH_RULES = ("composed_name", "ws_url", "ws_name")


def build_match_keys(df: DataFrame, key: str) -> DataFrame:
    """Return up to three match keys per product as ``key, rule, value`` rows.

    ``rule`` is an index into :data:`MATCH_RULES`, which lists the strongest rule first.
    """
    has_both_names = ~is_blank("winery_name") & ~is_blank("name")
    match_values = F.array(
        F.when(has_both_names, F.lower(composed_name())),
        null_if_blank("ws_url"),
        normalize_or_null("ws_name"),
    )
    return df.select(key, F.posexplode(match_values).alias("rule", "value")).dropna(
        subset="value"
    )
