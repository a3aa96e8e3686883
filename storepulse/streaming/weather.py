"""As-of join between a stream of city requests and a stream of weather readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.clock import HOUR, time_bucket
from storepulse.operators.skew import lookup_join
from storepulse.operators.weather import (
    LOCATION_KEY,
    join_by_city_name,
    city_coordinates,
    join_readings_as_of,
)
from storepulse.schemas import (
    BIGINT,
    CITY_REQUESTS,
    DOUBLE,
    OBSERVATIONS,
    TIMESTAMP,
    build_schema,
)
from storepulse.session import run_concurrently, staged, written
from storepulse.sources.versioned import VersionedTable, partition_by_date
from storepulse.streaming.job import StreamJob

GEOCODED_REQUESTS = build_schema(
    request_id=BIGINT, requested_at=TIMESTAMP, latitude=DOUBLE, longitude=DOUBLE
)
WEATHER_RESPONSES = build_schema(
    request_id=BIGINT, obs_id=BIGINT, observed_at=TIMESTAMP, temperature=DOUBLE
)


class CityWeather(StreamJob):
    """Joins each request to the latest reading for its city that is at most ``max_age`` seconds old.

    Either stream can be arbitrarily late, so no watermark could safely evict stream-stream join
    state. Both streams are persisted as tables instead. Each response is written immediately and
    recomputed whenever a reading arrives for the request's location and time.
    """

    def __init__(
        self, spark: SparkSession, output: str, cities: DataFrame, max_age: int = HOUR
    ) -> None:
        super().__init__(spark, output)
        self.places = written(city_coordinates(cities), "places")
        self.max_age = max_age
        self.requests = self.table(
            "requests",
            GEOCODED_REQUESTS,
            split=partition_by_date("requested_at", "date"),
        )
        self.readings = self.table(
            "readings", OBSERVATIONS, split=partition_by_date("observed_at", "date")
        )
        response_schema = build_schema(WEATHER_RESPONSES, requested_at=TIMESTAMP)
        self.answers = self.table(
            "answers", response_schema, ["request_id"], self.requests.split
        )

    def prepare(self, requests_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        return requests_df.unionByName(readings_df, allowMissingColumns=True)

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        requests_df = batch_df.filter(F.col("request_id").isNotNull()).select(
            *CITY_REQUESTS.names
        )
        geocoded_df = join_by_city_name(requests_df, self.places)
        readings_df = batch_df.filter("obs_id IS NOT NULL")
        new_requests_df, new_readings_df = run_concurrently(
            self.spark,
            lambda: self.requests.read_version(self.requests.append(geocoded_df, tag)),
            lambda: self.readings.read_version(self.readings.append(readings_df, tag)),
        )

        affected_requests_df = self._near(
            self.requests, "requested_at", new_readings_df, "observed_at", 1
        )
        with staged(
            new_requests_df.unionByName(affected_requests_df).distinct()
        ) as pending_df:
            candidate_readings_df = self._near(
                self.readings, "observed_at", pending_df, "requested_at", -1
            )
            with staged(candidate_readings_df) as staged_readings_df:
                self.answers.upsert(
                    join_readings_as_of(pending_df, staged_readings_df, self.max_age),
                    tag,
                )

    def read(self) -> DataFrame:
        return self.answers.read().drop("requested_at")

    def _near(
        self,
        table: VersionedTable,
        time_col: str,
        lookup_df: DataFrame,
        lookup_time_col: str,
        bucket_offset: int,
    ) -> DataFrame:
        """Read the stored rows that match ``lookup_df`` on location and time bucket.

        Each lookup row matches its own bucket and the one ``bucket_offset`` buckets away.
        """
        bucket = time_bucket(lookup_time_col, self.max_age)
        join_keys_df = lookup_df.select(
            *LOCATION_KEY,
            F.explode(F.array(bucket, bucket + bucket_offset)).alias("slot")
        )
        bucket_starts_df = join_keys_df.select(
            F.timestamp_seconds(F.col("slot") * self.max_age).alias(time_col)
        )
        bucketed_df = table.read_near(bucket_starts_df).withColumn(
            "slot", time_bucket(time_col, self.max_age)
        )
        return lookup_join(
            bucketed_df, join_keys_df.distinct(), [*LOCATION_KEY, "slot"], "left_semi"
        ).drop("slot")
