"""Tag vocabularies: synonym-to-label mappings and the stop tags to exclude."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.columns import array_or_empty
from cellarsweep.functions.tags import map_tags_to_labels
from cellarsweep.functions.text import fold, is_blank, tidy
from cellarsweep.operators.joins import salted_join
from cellarsweep.operators.reshape import unnest_with_position
from cellarsweep.workspace import materialize

# An inlined vocabulary is serialized with every task's plan, so larger ones are joined instead.
INLINE_ENTRIES = 1_000


def usable_entries(synonyms: DataFrame) -> DataFrame:
    """Return ``entry_id``, case-folded ``synonym`` and cleaned ``label`` where neither is blank."""
    return synonyms.filter(~is_blank("synonym") & ~is_blank("label")).select(
        "entry_id", fold("synonym").alias("synonym"), tidy("label").alias("label")
    )


def active_entries(synonyms: DataFrame) -> DataFrame:
    """Return the effective entry for each synonym: the usable entry with the lowest id."""
    return (
        usable_entries(synonyms)
        .groupBy("synonym")
        .agg(
            F.min("entry_id").alias("entry_id"),
            F.min_by("label", "entry_id").alias("label"),
        )
    )


@dataclass(frozen=True)
class InlineVocabulary:
    """A small vocabulary embedded in the query plan, so applying it needs no shuffle."""

    labels: Mapping[str, str]
    stop_tags: frozenset[str]

    @classmethod
    def of(
        cls,
        synonyms: Iterable[tuple[str | None, str | None]],
        stop_tags: Iterable[str | None],
    ) -> "InlineVocabulary":
        """Build from (synonym, label) pairs, skipping blanks and keeping each synonym's first label."""

        def clean_text(text: str | None) -> str:
            return " ".join((text or "").split())

        labels: dict[str, str] = {}
        for synonym, label in synonyms:
            if clean_text(synonym) and clean_text(label):
                labels.setdefault(clean_text(synonym).lower(), clean_text(label))
        return cls(
            labels,
            frozenset(clean_text(tag).lower() for tag in stop_tags if clean_text(tag)),
        )

    def apply(self, rows: DataFrame, column: str, key: str) -> DataFrame:
        """Map the whitespace-normalized tags in ``column`` to labels, then remove stop tags."""
        # A single lookup handles both steps: tags to be removed map to the empty string.
        tag_lookup = dict.fromkeys(sorted(self.stop_tags), "")
        for tag, label in self.labels.items():
            tag_lookup[tag] = "" if label.lower() in self.stop_tags else label
        labels = F.array_remove(map_tags_to_labels(column, tag_lookup), "")
        # Expressions nested in a lambda run in interpreted mode. Referencing the array more than
        # once stops Spark from inlining its expression there.
        return rows.withColumn(
            column, F.when(F.size(column) > 0, labels).otherwise(F.col(column))
        )


@dataclass(frozen=True)
class TableVocabulary:
    """A vocabulary of any size, backed by two tables that editors maintain.

    ``synonyms`` has ``entry_id``, ``synonym`` and ``label``; ``stop_list`` has ``stop_tag``.
    """

    synonyms: DataFrame
    stop_list: DataFrame

    def stop_tags(self) -> DataFrame:
        """Return the distinct case-folded stop tags as ``tag``."""
        non_blank_df = self.stop_list.filter(~is_blank("stop_tag"))
        return non_blank_df.select(fold("stop_tag").alias("tag")).distinct()

    def known_tags(self) -> DataFrame:
        """Return all stop tags and the synonyms and labels of usable entries as case-folded ``tag``."""
        entry_tag = F.explode(F.array("synonym", F.lower("label"))).alias("tag")
        return (
            usable_entries(self.synonyms)
            .select(entry_tag)
            .union(self.stop_tags())
            .distinct()
        )

    @cached_property
    def inlined(self) -> InlineVocabulary | None:
        """The in-memory equivalent, or None if either table exceeds ``INLINE_ENTRIES`` rows."""
        entries = self.synonyms.orderBy("entry_id").take(INLINE_ENTRIES + 1)
        stop_list = self.stop_list.take(INLINE_ENTRIES + 1)
        if max(len(entries), len(stop_list)) > INLINE_ENTRIES:
            return None
        return InlineVocabulary.of(
            [(entry.synonym, entry.label) for entry in entries],
            [row.stop_tag for row in stop_list],
        )

    def apply(self, rows: DataFrame, column: str, key: str) -> DataFrame:
        """Map the whitespace-normalized tags in ``column`` to labels, then remove stop tags.

        For a large vocabulary, the arrays are exploded, joined to the lookup table and regrouped
        by ``key``, which must be unique.
        """
        if self.inlined:
            return self.inlined.apply(rows, column, key)
        exploded_df = unnest_with_position(rows, column, "spelling", key)
        joined_df = salted_join(
            exploded_df.withColumn("tag", F.lower("spelling")),
            materialize(self._outcomes()),
            ["tag"],
            "left",
            spread_by=key,
        )
        indexed_label = F.struct("pos", F.coalesce("label", "spelling").alias("label"))
        labels_df = (
            joined_df.filter(F.isnull("stopped"))
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(indexed_label))["label"].alias("_labels"))
        )
        return (
            rows.join(labels_df, key, "left")
            .withColumn(column, array_or_empty("_labels"))
            .drop("_labels")
        )

    def _outcomes(self) -> DataFrame:
        """Return ``tag``, ``label`` and ``stopped`` (true or null) for each mapped or removed tag."""
        entries = active_entries(self.synonyms)
        stop_tags = self.stop_tags().withColumn("stopped", F.lit(True))
        mapped_df = (
            entries.withColumn("tag", F.lower("label"))
            .join(stop_tags, "tag", "left")
            .select(F.col("synonym").alias("tag"), "label", "stopped")
        )
        unmapped_stop_tags = stop_tags.join(mapped_df, "tag", "left_anti")
        return mapped_df.unionByName(unmapped_stop_tags, allowMissingColumns=True)


Vocabulary = InlineVocabulary | TableVocabulary
