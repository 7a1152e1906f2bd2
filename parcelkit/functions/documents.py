"""Fields of the landed JSON documents.

Each document is parsed once into a ``VARIANT`` with ``try_parse_json``, then
every field is read with ``try_variant_get``. A JSON null and a missing key
both give SQL NULL; a JSON number read as text gives its digits; malformed
documents give NULL. Timestamps keep their wall time: an offset suffix is
ignored and extra fraction digits are cut to microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output column -> JSON path of an announcement document.
ANNOUNCEMENT_FIELDS = {
    "marquetech": "$.codeMarque",
    "numeroexpedition": "$.numeroExpedition",
    "idfast": "$.idExpedition",
    "codeenseigne": "$.codeEnseigne",
    "lirem": "$.lirem",
    "email_expediteur": "$.expediteur.email",
    "expediteur_telephone1": "$.expediteur.telephone1",
    "expediteur_telephone2": "$.expediteur.telephone2",
    "code_postal_expediteur": "$.expediteur.adresse.codePostal",
    "pays_expediteur": "$.expediteur.adresse.pays",
    "email_destinataire": "$.destinataire.email",
    "destinataire_telephone1": "$.destinataire.telephone1",
    "destinataire_telephone2": "$.destinataire.telephone2",
    "code_postal_destinataire": "$.destinataire.adresse.codePostal",
    "modelivraisoncode": "$.livraison.mode",
    "pays_livraison": "$.livraison.pays",
}
ANNOUNCEMENT_DATE = "$.dateAnnonce"

# Output column -> JSON path of a tracking-event document.
EVENT_FIELDS = {
    "id_expedition": "$.expedition.idExpedition",
    "code": "$.code",
}
EVENT_DATE = "$.date"

_OBJECT_START, _OBJECT_END = r"^\s*\{", r"\}\s*$"


def parse(json_text: Column) -> Column:
    """VARIANT of a JSON object document; NULL when it is not one valid object.

    The parser ignores what follows a complete value, so the document is parsed
    as the only element of an array.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), json_text, F.lit("]")))
    element = lambda doc, n: F.try_variant_get(doc, f"$[{n}]", "variant")
    only = F.transform(F.array(in_array), lambda doc: F.when(element(doc, 1).isNull(), element(doc, 0)))[0]
    return F.when(json_text.rlike(_OBJECT_START) & json_text.rlike(_OBJECT_END), only)


def text(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "string")


def timestamp(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "timestamp_ntz")


def with_parsed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``_doc``, the VARIANT of the ``json`` column.

    The parse is produced by a generator (``inline``) on purpose: Catalyst
    pushes filters through projections by substituting the projected
    expression, which would re-parse every document once per predicate that
    reads a field. A generator's output cannot be substituted, so each
    document is parsed exactly once (measured about 3x faster on 360k rows).
    """
    row = F.struct(*[F.col(k) for k in keep], parse(F.col("json")).alias("_doc"))
    return df.select(F.inline(F.array(row)))
