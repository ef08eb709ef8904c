"""Schemas for the three datasets and for the logs written by external models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from foldcast.core.tables import ID
from foldcast.functions.expressions import quoted


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a ``{name: SQL type}`` mapping to a DDL schema string."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Dataset:
    """A dataset with a labelled training table and an unlabelled scoring table.

    Attributes:
        name: The table name prefix, also used as the ``dataset`` value of uploads.
        columns: An ordered mapping of training table columns to SQL types.
        label: The label column, present only in the training table.
        month_columns: String columns that must contain a year-month value.
        multi_line: Whether a quoted CSV field may span lines.
        aliases: A mapping of alternative input column names to canonical names.
    """

    name: str
    columns: Mapping[str, str]
    label: str
    month_columns: tuple[str, ...] = ()
    multi_line: bool = False
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def scoring_columns(self) -> dict[str, str]:
        """The columns of the scoring table."""
        return {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name != self.label
        }

    def column_for(self, name: str) -> str:
        """Resolve an input column name to its canonical name, e.g. ``SalePrice`` to ``sale_price``.

        Unknown names are returned unchanged.
        """
        by_normalized_name = {
            _normalize_column_name(column): column for column in self.columns
        }
        return self.aliases.get(name) or by_normalized_name.get(
            _normalize_column_name(name), name
        )


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


KEYWORD_FLAGS = tuple(f"kw{i}" for i in range(1, 14))

FLATS = Dataset(
    name="flats",
    columns={
        ID: "bigint",
        "list_date": "string",
        "street_id": "bigint",
        "build_tech": "double",
        "floor_no": "double",
        "area": "double",
        "rooms": "double",
        "balcon": "double",
        "metro_dist": "double",
        "g_lift": "double",
        "n_photos": "double",
        **dict.fromkeys(KEYWORD_FLAGS, "int"),
        "price": "double",
    },
    label="price",
    month_columns=("list_date",),
    aliases={"date": "list_date", "floor": "floor_no"},
)

HOUSES = Dataset(
    name="houses",
    columns={
        ID: "bigint",
        "neighborhood": "string",
        "ms_zoning": "string",
        "lot_frontage": "double",
        "lot_area": "double",
        "alley": "string",
        "utilities": "string",
        "house_style": "string",
        "overall_qual": "double",
        "overall_cond": "double",
        "year_built": "double",
        "year_remod_add": "double",
        "exterior_1st": "string",
        "exterior_2nd": "string",
        "mas_vnr_type": "string",
        "mas_vnr_area": "double",
        "bsmt_qual": "string",
        "bsmt_cond": "string",
        "bsmt_exposure": "string",
        "bsmt_fin_type1": "string",
        "bsmt_fin_sf1": "double",
        "bsmt_fin_type2": "string",
        "bsmt_fin_sf2": "double",
        "bsmt_unf_sf": "double",
        "total_bsmt_sf": "double",
        "electrical": "string",
        "first_flr_sf": "double",
        "second_flr_sf": "double",
        "gr_liv_area": "double",
        "bsmt_full_bath": "double",
        "bsmt_half_bath": "double",
        "full_bath": "double",
        "half_bath": "double",
        "kitchen_qual": "string",
        "tot_rms_abv_grd": "double",
        "functional": "string",
        "fireplaces": "double",
        "fireplace_qu": "string",
        "garage_type": "string",
        "garage_yr_blt": "double",
        "garage_finish": "string",
        "garage_cars": "double",
        "garage_area": "double",
        "garage_qual": "string",
        "garage_cond": "string",
        "pool_area": "double",
        "pool_qc": "string",
        "fence": "string",
        "misc_feature": "string",
        "solar_kw": "double",
        "yr_sold": "double",
        "sale_type": "string",
        "sale_price": "double",
    },
    label="sale_price",
    aliases={"1stFlrSF": "first_flr_sf", "2ndFlrSF": "second_flr_sf"},
)

POSTS = Dataset(
    name="posts",
    columns={
        ID: "bigint",
        "keyword": "string",
        "user_location": "string",
        "text": "string",
        "target": "int",
    },
    label="target",
    multi_line=True,
    aliases={"location": "user_location"},
)

DATASETS = {dataset.name: dataset for dataset in (FLATS, HOUSES, POSTS)}

UPLOADS_SCHEMA = "file_id bigint, dataset string, file_name string, body string"
BACKTESTS_SCHEMA = "id bigint, model string, pred double"
SAVED_PREDICTIONS_SCHEMA = (
    "id bigint, model string, fold int, pred double, saved_at timestamp"
)
LOSS_LOGS_SCHEMA = (
    "run_id bigint, task string, iter int, learn_loss double, valid_loss double"
)
