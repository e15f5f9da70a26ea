"""JDBC reads and writes against the embedded Derby that ships with Spark. It runs in memory and opens no port."""

from showbill.model import STORED_TABLES, TEXT, TIME
from showbill.sources.database import append_to_database, read_database
from tests.support.tables import count_rows

URL = "jdbc:derby:memory:showbill"


def column_definition(name, field) -> str:
    sql_type = {TEXT: f"VARCHAR({field.max_length})", TIME: "TIMESTAMP"}.get(
        field.type, "INTEGER"
    )
    return f"{name} {sql_type} NOT NULL" + (
        f" REFERENCES {field.parent}" if field.parent else ""
    )


def test_jdbc_round_trip_with_32_bit_ids_and_foreign_keys(spark, t, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{URL};create=true")
    for table, fields in STORED_TABLES.items():
        columns = [column_definition(name, field) for name, field in fields.items()]
        primary_key = [f"PRIMARY KEY ({table}id)"] if f"{table}id" in fields else []
        connection.createStatement().execute(
            f"CREATE TABLE {table} ({', '.join(columns + primary_key)})"
        )
    connection.close()

    append_to_database(t, URL)
    loaded = read_database(spark, URL, connections=3)

    assert len(count_rows(loaded.ticket.selectExpr("spark_partition_id()"))) == 3
    for table in STORED_TABLES:
        assert loaded[table].dtypes == t[table].dtypes
        assert count_rows(loaded[table]) == count_rows(t[table])
