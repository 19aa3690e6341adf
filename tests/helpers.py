import duckdb

from pyspark.sql import functions as F

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def line_table(spark, lines, file_name="f.csv", header="h"):
    """A line table with a header line 1 followed by ``lines``."""
    rows = [(file_name, 1, header)] + [(file_name, i + 2, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def rows_of(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=repr) if order is None else out


def duckdb_rows(data_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def normalize(rows, digits=6):
    def norm(v):
        if isinstance(v, float):
            return round(v, digits)
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def topic_frame(spark, messages):
    """Messages ``(topic, key_bytes, value_bytes)`` as a topic table with offsets in order."""
    rows = [(k, v, t, 0, i, None) for i, (t, k, v) in enumerate(messages)]
    df = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    return df.withColumn("timestamp", F.current_timestamp())


def reading_line(no, y, m, d, hour, pm25):
    return f"{no},{y},{m},{d},{hour},{pm25},-4,7,1003,SE,2.5,0,1"
