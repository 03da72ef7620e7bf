"""The exchange's two code tables, with lookups between codes and descriptions."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import InvalidQueryError

SPOT = 10
ODD_LOT = 20
FORWARD = 30
CALL = 70
PUT = 80

_NUMERIC_CODE_PATTERN = " *[+-]?[0-9]{1,9} *"


@dataclass(frozen=True)
class CodeTable:
    """Lookup table of the codes and descriptions for one quote column."""

    column: str
    descriptions: Mapping[int, str]

    @property
    def description_column(self) -> str:
        return f"descricao_{self.column}"

    @property
    def schema(self) -> str:
        return f"{self.column} int, {self.description_column} string"

    @property
    def codes(self) -> dict[str, int]:
        """Mapping from description to code. A duplicate description maps to its highest code."""
        return {text: code for code, text in sorted(self.descriptions.items())}

    @property
    def relation(self) -> str:
        """The table as an inline SQL relation, for use in a FROM clause."""
        rows = ", ".join(
            f"({code}, '{text}')" for code, text in self.descriptions.items()
        )
        return f"(VALUES {rows}) AS {self.column}_codes({self.column}, {self.description_column})"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.sql(f"SELECT * FROM {self.relation}")

    def resolve(self, value: int | str, codes: Mapping[str, int] | None = None) -> int:
        """Resolve a description (case-insensitive) or a numeric value to its code."""
        text = str(value).upper()
        codes = self.codes if codes is None else codes
        if text in codes:
            return codes[text]
        if re.fullmatch(_NUMERIC_CODE_PATTERN, text):
            return int(text)
        raise InvalidQueryError(
            f"{value!r} is neither a description nor a number of {self.column}"
        )

    def resolve_in(
        self, lookup_table: DataFrame, values: Sequence[int | str]
    ) -> list[int]:
        """Apply `resolve` to each value, using the descriptions in a stored lookup table."""
        description = F.col(self.description_column)
        matches = lookup_table.filter(
            description.isin([str(value).upper() for value in values])
        ).dropna()
        codes = dict(sorted(matches.select(description, self.column).collect()))
        return [self.resolve(value, codes) for value in values]

    def resolve_column(self, text: Column) -> Column:
        """Resolve a column to codes like `resolve`, returning null for unrecognized text."""
        entries = ", ".join(
            f"'{description}', {code}" for description, code in self.codes.items()
        )
        mapped_code = F.try_element_at(F.expr(f"map({entries})"), F.upper(text))
        return F.when(
            text.rlike(rf"^{_NUMERIC_CODE_PATTERN}\z"), text.cast("int")
        ).otherwise(mapped_code)


# Bulletin codes. Callers use descriptions as keys, so keep the exact spelling, even for code 56.
BULLETIN_CODES = CodeTable(
    "codbdi",
    {
        2: "LOTE PADRÃO",
        5: "SANCIONADAS",
        6: "CONCORDATÁRIAS",
        7: "RECUPERAÇÃO EXTRAJUDICIAL",
        8: "RECUPERAÇÃO JUDICIAL",
        9: "REGIME DE ADMINISTRAÇÃO ESPECIAL TEMPORÁRIA",
        10: "DIREITOS E RECIBOS",
        11: "INTERVENÇÃO",
        12: "FUNDOS IMOBILIÁRIOS",
        14: "CERTIFICADOS DE INVESTIMENTO",
        18: "OBRIGAÇÕES",
        22: "BÔNUS (PRIVADOS)",
        26: "APÓLICES/BÔNUS/TÍTULOS (PÚBLICOS)",
        32: "EXERCÍCIO DE OPÇÕES DE COMPRA DE ÍNDICES",
        33: "EXERCÍCIO DE OPÇÕES DE VENDA DE ÍNDICES",
        38: "EXERCÍCIO DE OPÇÕES DE COMPRA",
        42: "EXERCÍCIO DE OPÇÕES DE VENDA",
        46: "LEILÃO DE AÇÕES EM MORA",
        48: "LEILÃO DE AÇÕES (ART. 49)",
        49: "LEILÃO DE AÇÕES",
        50: "LEILÃO DE AÇÕES",
        51: "LEILÃO DE AÇÕES",
        52: "LEILÃO DE AÇÕES",
        53: "LEILÃO DE AÇÕES",
        54: "LEILÃO DE AÇÕES",
        56: "LEILão DE AÇÕES",
        58: "LEILÃO",
        60: "LEILÃO",
        61: "LEILÃO",
        62: "LEILÃO",
        66: "DEBÊNTURES COM DATA DE VENCIMENTO ATÉ 3 ANOS",
        68: "DEBÊNTURES COM DATA DE VENCIMENTO MAIOR QUE 3 ANOS",
        70: "FUTURO COM RETENÇÃO DE GANHOS",
        71: "FUTURO COM MOVIMENTAÇÃO DIÁRIA",
        74: "OPÇÕES DE COMPRA DE ÍNDICES",
        75: "OPÇÕES DE VENDA DE ÍNDICES",
        78: "OPÇÕES DE COMPRA",
        82: "OPÇÕES DE VENDA",
        83: "BOVESPAFIX",
        84: "SOMA FIX",
        90: "TERMO",
        96: "FRACIONÁRIO",
        99: "TOTAL",
    },
)

# Market types.
MARKET_TYPES = CodeTable(
    "tpmerc",
    {
        10: "VISTA",
        12: "EXERCÍCIO DE OPÇÕES DE COMPRA",
        13: "EXERCÍCIO DE OPÇÕES DE VENDA",
        17: "LEILÃO",
        20: "FRACIONÁRIO",
        30: "TERMO",
        50: "FUTURO COM RETENÇÃO DE GANHO",
        60: "FUTURO COM MOVIMENTAÇÃO DIÁRIA",
        70: "OPÇÕES DE COMPRA",
        80: "OPÇÕES DE VENDA",
    },
)
