"""Lead segmentation: fit segments with k-means, and profile and evaluate existing segments."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame

from tallycast.functions.sql import literal
from tallycast.operators import cluster_quality, clustering
from tallycast.operators.bounded import create_local_df
from tallycast.operators.clustering import (
    KMeansClusterer,
    assign_nearest,
    kmeans,
    nearest_centroid,
)
from tallycast.operators.encoding import feature_array, is_selected
from tallycast.operators.relational import unpivot_variables, aggregate_by
from tallycast.operators.splitting import exact_split
from tallycast.plans.leads.preparation import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    build_cleaner,
    build_encoder,
    get_predictor_expressions,
)
from tallycast.session import run_concurrently
from tallycast.sources.storage import materialize

DEFAULT_NUM_SEGMENTS = 6

# Clustering features: these one-hot levels, occupation, and every numeric column except the activity score.
# The label is excluded so that it does not leak into the segments' conversion rates.
SEGMENT_VARIABLES = (
    "origen_Landing Page Submission",
    "origen_Lead Add Form",
    "ult_actividad_Chat Conversation",
    "ult_actividad_Email Opened",
    "ult_actividad_SMS Sent",
    "ocupacion_*",
    *(f"{name}_mms" for name in NUMERIC_COLUMNS if name != "score_actividad"),
)


@dataclass(frozen=True)
class Points:
    """Leads with ``id``, ``compra`` and a ``point`` feature array whose elements are named by ``variables``."""

    rows: DataFrame
    variables: list[str]

    @classmethod
    def of(
        cls,
        datamart: DataFrame,
        keep: Sequence[str] = SEGMENT_VARIABLES,
        exclude: Sequence[str] = (),
    ) -> "Points":
        selected = {
            name: sql
            for name, sql in get_predictor_expressions(datamart).items()
            if is_selected(name, keep, exclude)
        }
        if not selected:
            raise ValueError("none of the chosen variables exists")
        return cls(
            datamart.selectExpr(
                "id", "compra", f"{feature_array(selected.values())} AS point"
            ),
            list(selected),
        )

    def stored(self) -> "Points":
        """Materialize the points to avoid recomputing them on each scan."""
        return replace(self, rows=materialize(self.rows))

    def where(self, condition: str) -> "Points":
        return replace(self, rows=self.rows.where(condition))

    def with_segments(self, segments: DataFrame) -> "Points":
        """Left join each lead's existing ``segmento``, which is null for unassigned leads."""
        return replace(
            self, rows=self.rows.join(segments.dropDuplicates(["id"]), "id", "left")
        )

    def members(self) -> "Points":
        """Filter to the leads that are assigned to a segment."""
        return self.where("segmento IS NOT NULL")

    def with_split(self) -> "Points":
        """Add ``split``, holding out 30% of the leads for validation."""
        return replace(self, rows=exact_split(self.rows, ["id"]))


def build_segmentation_pipeline(
    k: int = DEFAULT_NUM_SEGMENTS,
    keep: Sequence[str] = SEGMENT_VARIABLES,
    exclude: Sequence[str] = (),
) -> Pipeline:
    """Build a cleaning, encoding and k-means pipeline for the selected variables, to be fitted on contactable leads."""
    columns = CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
    clusterer = KMeansClusterer(k=k, keyCol="id", outputCol="segmento")
    return Pipeline(
        stages=[
            build_cleaner(columns),
            build_encoder(columns, keep, exclude),
            clusterer,
        ]
    )


def fit_segments(points: Points, k: int = DEFAULT_NUM_SEGMENTS) -> Points:
    """Fit k-means on the training split and add ``split``, ``segmento`` and ``distance`` to every lead."""
    split_points = points.stored().with_split()
    centroids = kmeans(split_points.rows.where("split = 'train'"), "id", [k])[k]
    return replace(
        split_points, rows=assign_nearest(split_points.rows, centroids, "segmento")
    )


def sweep_cluster_counts(
    points: Points, k_values: Sequence[int] = (3, 4, 5, 6)
) -> DataFrame:
    """Compute four quality metrics for each k's best clustering of the training split, to help choose k."""
    spark = points.rows.sparkSession
    train_df = points.stored().with_split().rows.where("split = 'train'")
    label_cols = {
        f"label_{k}": nearest_centroid(centroids)["label"]
        for k, centroids in kmeans(train_df, "id", k_values).items()
    }
    stack_expr = f"stack({len(k_values)}, {', '.join(f'{k}, label_{k}' for k in k_values)}) AS (clustering, label)"
    assignments = materialize(train_df.withColumns(label_cols)).selectExpr(
        "id", "point", stack_expr
    )
    metrics_by_k, silhouettes = run_concurrently(
        spark,
        lambda: cluster_quality.compute_cluster_metrics(
            assignments, len(points.variables)
        ),
        lambda: cluster_quality.compute_overall_silhouettes(
            cluster_quality.compute_cluster_silhouettes(assignments, "id")
        ),
    )
    rows = [
        (
            k,
            metrics.n,
            metrics.inertia,
            silhouettes[k],
            metrics.calinski,
            metrics.davies,
        )
        for k, metrics in metrics_by_k.items()
    ]
    return create_local_df(
        spark,
        rows,
        "k int, n bigint, elbow double, silhouette double, calinski double, davies double",
    )


def profile(members: Points, by: Sequence[str] = ()) -> DataFrame:
    """Compute each segment's size and variable means, with its conversion rate reported as variable ``compra``."""
    value_exprs = {
        name: f"point[{index}]" for index, name in enumerate(members.variables)
    } | {"compra": "compra"}
    mean_exprs = {
        f"mean_{index}": f"avg({expr})"
        for index, expr in enumerate(value_exprs.values())
    }
    wide_df = aggregate_by(members.rows, [*by, "segmento"], n="count(*)", **mean_exprs)
    return unpivot_variables(
        wide_df, dict(zip(value_exprs, mean_exprs)), [*by, "segmento", "n"]
    ).selectExpr(*by, "variable", "segmento", "n", "value AS media")


def pivot_segment_profiles(
    profiles: DataFrame, prefix: str = "s", k: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Pivot the profile means to one column per segment, for the heat map."""
    columns = {
        f"{prefix}{segment}": f"max(IF(segmento = {segment}, media, NULL))"
        for segment in range(k)
    }
    return aggregate_by(profiles, ["variable"], **columns)


def compute_segment_stability(members: Points) -> DataFrame:
    """Compare the overall segment profiles with those from a random 70/30 train/validation split."""
    splits = ("train", "validation")
    return aggregate_by(
        profile(members.stored().with_split(), by=["split"]),
        ["variable", "segmento"],
        n="sum(n)",
        media="sum(n * media) / sum(n)",
        **{f"n_{split}": f"sum(IF(split = '{split}', n, 0))" for split in splits},
        **{
            f"media_{split}": f"max(IF(split = '{split}', media, NULL))"
            for split in splits
        },
    )


def compute_segment_quality(members: Points) -> DataFrame:
    """Return one row with the inertia and the Calinski-Harabasz and Davies-Bouldin indices of the existing segments."""
    metrics = cluster_quality.compute_cluster_metrics(
        _to_cluster_assignments(members), len(members.variables)
    )
    row = astuple(metrics.get(0, cluster_quality.ClusterMetrics()))
    return create_local_df(
        members.rows.sparkSession,
        [row],
        "n bigint, k int, inertia double, calinski double, davies double",
    )


def compute_segment_silhouette(members: Points) -> DataFrame:
    """Compute the silhouette score of each existing segment, along with the overall score."""
    silhouettes = cluster_quality.compute_cluster_silhouettes(
        _to_cluster_assignments(members), "id"
    )
    overall = literal(cluster_quality.compute_overall_silhouettes(silhouettes).get(0))
    return silhouettes.selectExpr(
        "label AS segmento", "n", "silhouette", f"double({overall}) AS overall"
    )


def assign_nearest_segments(points: Points) -> DataFrame:
    """Return each lead's existing segment, if any, and the segment with the ``nearest`` centroid."""
    assigned = clustering.assign_nearest_from_table(
        points.rows, _compute_segment_centroids(points), "nearest"
    )
    return assigned.select("id", "segmento", "nearest", "distance")


def refine_segments(points: Points) -> DataFrame:
    """Run k-means on all leads, initialized from the existing centroids so that segment ids keep their meaning."""
    centroids = clustering.run_lloyd_from_table(
        points.rows, _compute_segment_centroids(points), len(points.variables)
    )
    return clustering.assign_nearest_from_table(
        points.rows.select("id", "point"), centroids, "segmento"
    ).drop("point")


def _compute_segment_centroids(points: Points) -> DataFrame:
    members = points.members().rows.withColumnRenamed("segmento", "label")
    return materialize(
        clustering.compute_centroids(members, ["label"], len(points.variables))
    )


def _to_cluster_assignments(members: Points) -> DataFrame:
    return materialize(
        members.rows.selectExpr("id", "0 AS clustering", "segmento AS label", "point")
    )
