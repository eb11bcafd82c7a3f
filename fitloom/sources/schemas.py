"""Input table schemas and source CSV layouts.

Numeric columns that contain sentinel values (``total_charges``, ``horsepower``) are declared as
strings, so that cleaning them is an explicit step rather than a side effect of reading.
"""

from dataclasses import dataclass

Schema = dict[str, str]

CUSTOMER_SCHEMA: Schema = {
    "customer_id": "string",
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    "online_security": "string",
    "online_backup": "string",
    "device_protection": "string",
    "tech_support": "string",
    "streaming_tv": "string",
    "streaming_movies": "string",
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "string",
    "churn": "string",
}

CAR_SCHEMA: Schema = {
    "mpg": "double",
    "cylinders": "int",
    "displacement": "double",
    "horsepower": "string",
    "weight": "int",
    "acceleration": "double",
    "model_year": "int",
    "origin": "int",
    "car_name": "string",
}

CAR_FEATURES = (
    "mpg",
    "cylinders",
    "displacement",
    "horsepower",
    "weight",
    "acceleration",
    "model_year",
)

TWEET_SCHEMA: Schema = {"tweet_id": "bigint", "label": "int", "tweet": "string"}

TABLE_SCHEMAS: dict[str, Schema] = {
    "subscribers": {"record_id": "bigint", **CUSTOMER_SCHEMA},
    "subscriber_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        **CUSTOMER_SCHEMA,
    },
    "cars": {"car_id": "bigint", **CAR_SCHEMA},
    "car_prototypes": {
        "prototype_id": "bigint",
        "prototype_name": "string",
        **dict.fromkeys(CAR_FEATURES, "double"),
    },
    "tweets": TWEET_SCHEMA,
    "tweet_feed": {
        "tweet_id": "bigint",
        "author_id": "bigint",
        "posted_at": "timestamp",
        "received_at": "timestamp",
        "tweet": "string",
    },
    "prediction_log": {
        "log_id": "bigint",
        "run_name": "string",
        "model_name": "string",
        "scored_at": "timestamp",
        "received_at": "timestamp",
        "score": "double",
        "prediction": "int",
        "label": "int",
    },
    "csv_lines": {
        "line_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "string",
    },
    "stop_words": {"word": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}


@dataclass(frozen=True)
class CsvLayout:
    """A dataset's expected CSV header and its target columns, in field order."""

    header: str
    columns: Schema

    @property
    def field_names(self) -> list[str]:
        """The field names to match against a header. Source files use ``id`` for ``tweet_id``."""
        return ["id" if name == "tweet_id" else name for name in self.columns]


# Header lines as the source systems write them.
CSV_LAYOUTS = {
    "subscribers": CsvLayout(
        "customerID,gender,SeniorCitizen,Partner,Dependents,tenure,PhoneService,MultipleLines,"
        "InternetService,OnlineSecurity,OnlineBackup,DeviceProtection,TechSupport,StreamingTV,"
        "StreamingMovies,Contract,PaperlessBilling,PaymentMethod,MonthlyCharges,TotalCharges,Churn",
        CUSTOMER_SCHEMA,
    ),
    "cars": CsvLayout(
        "mpg,cylinders,displacement,horsepower,weight,acceleration,model year,origin,car name",
        CAR_SCHEMA,
    ),
    "tweets": CsvLayout("id,label,tweet", TWEET_SCHEMA),
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
