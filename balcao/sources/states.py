"""Reference data for Brazil's states and Federal District."""

from pyspark.sql import DataFrame, SparkSession

from balcao.functions.expressions import create_literal_df

# The 27 official two-letter codes and names, by region.
STATES_BY_REGION = {
    "Norte": {
        "AC": "Acre",
        "AM": "Amazonas",
        "AP": "Amapá",
        "PA": "Pará",
        "RO": "Rondônia",
        "RR": "Roraima",
        "TO": "Tocantins",
    },
    "Nordeste": {
        "AL": "Alagoas",
        "BA": "Bahia",
        "CE": "Ceará",
        "MA": "Maranhão",
        "PB": "Paraíba",
        "PE": "Pernambuco",
        "PI": "Piauí",
        "RN": "Rio Grande do Norte",
        "SE": "Sergipe",
    },
    "Centro-Oeste": {
        "DF": "Distrito Federal",
        "GO": "Goiás",
        "MS": "Mato Grosso do Sul",
        "MT": "Mato Grosso",
    },
    "Sudeste": {
        "ES": "Espírito Santo",
        "MG": "Minas Gerais",
        "RJ": "Rio de Janeiro",
        "SP": "São Paulo",
    },
    "Sul": {"PR": "Paraná", "RS": "Rio Grande do Sul", "SC": "Santa Catarina"},
}


def build_states_lookup(spark: SparkSession) -> DataFrame:
    """Build the 27-row lookup table of ``state``, ``state_name`` and ``region``."""
    rows = [
        (code, name, region)
        for region, states in STATES_BY_REGION.items()
        for code, name in states.items()
    ]
    return create_literal_df(
        spark, rows, "state string, state_name string, region string"
    )
