"""Incremental risk scoring from account behaviour between batch rebuilds of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from muletrace.operators import behaviour
from muletrace.plans.training import DEFAULT_RUN_NAME, load_model
from muletrace.sources.lake import GRAPH_FEATURES, Lake
from muletrace.sources.versioned import VersionedTable
from muletrace.streaming.job import TransferStreamJob


class RiskScores(TransferStreamJob):
    """Scores the accounts updated in each micro-batch, using the model and graph features stored in the lake."""

    name = "risk_scores"

    def __init__(
        self,
        lake: Lake,
        fx_rates: DataFrame,
        interval: str | None = None,
        run_name: str = DEFAULT_RUN_NAME,
    ):
        super().__init__(lake, fx_rates, interval)
        self.run_name = run_name

    @property
    def _tallies(self) -> VersionedTable:
        return self._table(
            "tallies",
            behaviour.COUNTER_SCHEMA,
            *behaviour.COUNTER_KEY,
            cluster_by="account_id",
        )

    @property
    def _scores(self) -> VersionedTable:
        schema = (
            "account_id string, n_out bigint, n_in bigint, n_self bigint, usd_out double, usd_in double, "
            "label int, risk_score double"
        )
        return self._table("scores", schema, "account_id")

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        model = load_model(self.lake, self.run_name)
        graph_features_df = self.lake.read(GRAPH_FEATURES)

        def rescore_accounts(batch_id: int, updated_counters_df: DataFrame) -> None:
            updated_accounts_df = (
                self._tallies.commit(batch_id, updated_counters_df)
                .select("account_id")
                .distinct()
            )
            features_df = behaviour.features_from_counters(
                self._tallies.read(keys=updated_accounts_df)
            )
            batch_graph_features_df = graph_features_df.join(
                updated_accounts_df, "account_id", "left_semi"
            )
            self._scores.commit(
                batch_id,
                model.score(
                    behaviour.with_graph_features(features_df, batch_graph_features_df)
                ),
            )

        return [
            self._on_change(
                behaviour.tally(self._clean(source_df)), rescore_accounts, cached=True
            )
        ]

    def result(self) -> DataFrame:
        return self._scores.read()
