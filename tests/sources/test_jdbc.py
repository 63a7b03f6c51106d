import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_same_rows, settings, table
from tillhouse.schemas import USERS_SCHEMA
from tillhouse.sources.jdbc import (
    JdbcTable,
    connection_settings,
    create_embedded_database,
)


@pytest.fixture
def users(spark):
    return JdbcTable(
        spark, create_embedded_database(spark), "users", USERS_SCHEMA, "id"
    )


def test_table_is_created_and_existing_rows_are_not_updated(spark, users):
    initial_rows = [(-1, None, ""), (2**40, " é ", None)]
    assert users.read().count() == 0
    users.insert_missing(table(spark, initial_rows, USERS_SCHEMA))
    users.insert_missing(
        table(spark, [(-1, "changed", "changed"), (3, "c", "C")], USERS_SCHEMA)
    )
    assert_same_rows(users.read(), [*initial_rows, (3, "c", "C")])


def test_database_enforces_primary_key(spark, users):
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        users.insert_missing(
            table(spark, [(1, "a", "a"), (1, "b", "b")], USERS_SCHEMA).coalesce(1)
        )


def test_connection_settings_are_read_from_spark_conf(spark):
    with settings(spark, {"spark.tillhouse.jdbc.user": "shop"}):
        assert connection_settings(spark) == {"user": "shop"}
