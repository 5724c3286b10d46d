"""Enrich findings with human-readable descriptions, error messages and remediation advice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.audits.checks import (
    ERROR,
    FAILED,
    LIST_CHECK,
    READ_CHECK,
    build_findings,
    is_confirmed,
    is_sign_in,
)
from trastienda.functions.http import is_success
from trastienda.functions.text import fill_null, translate_codes

EXPLANATION_COLUMNS = ("description", "error_kind", "error_message", "advice")
_CREDENTIALS_CHECK = "VULN-001"

# Each check's description, phrased as a question, and the remediation for a confirmed exposure.
DESCRIPTIONS = {
    "FSA-001": "¿Sirve la cuenta incluida en la aplicación para abrir una sesión?",
    "FSA-002": "¿Deja esa sesión ver los datos de su propia cuenta?",
    "FSA-003": "¿Deja esa sesión descargar objetos del bucket?",
    "FSA-004": "¿Deja esa sesión guardar objetos nuevos en el bucket?",
    "FSA-005": "¿Deja esa sesión ver qué objetos contiene el bucket?",
    "VULN-001": "¿Viajan un usuario y una contraseña dentro de la aplicación publicada?",
    "VULN-002": "¿Se pueden canjear esas credenciales por un token válido?",
    "VULN-003": "¿Acepta el bucket las peticiones hechas con ese token?",
    "VULN-004": "¿Entrega el bucket los nombres de sus objetos a quien tenga ese token?",
}
ADVICE = {
    "FSA-001": "Desactivar la cuenta compartida y hacer que cada persona entre con la suya.",
    "FSA-002": "Quitar del perfil de la cuenta todo dato que identifique a una persona.",
    "FSA-003": "Permitir leer cada objeto solo a su dueño, y tratar lo ya guardado como divulgado.",
    "FSA-004": "Aceptar cargas solo con enlaces firmados, y buscar objetos de origen desconocido.",
    "FSA-005": "Negar el listado a las sesiones de la aplicación, que ya conocen sus rutas.",
    "VULN-001": "Publicar una versión sin esas credenciales y anular las que ya se distribuyeron.",
    "VULN-002": "Anular los tokens emitidos y exigir que los pida una aplicación verificada.",
    "VULN-003": "Hacer que el bucket compruebe quién pide el objeto, no solo que tenga un token.",
    "VULN-004": "Cerrar el inventario y sacar de los nombres de objeto los números de pedido.",
}
_ERROR_MESSAGES = {
    "exception": "La prueba se interrumpió antes de obtener un resultado",
    "no_credentials": "No se encontraron credenciales en la aplicación",
    "http": "El servicio no respondió",
    "no_token": "La respuesta no traía ningún token",
}


def build_explained_findings(
    observations: DataFrame, suite: str, *extra_columns: str
) -> DataFrame:
    """Return one suite's findings with ``extra_columns`` and the ``EXPLANATION_COLUMNS``.

    Error messages are built only from the error kind and the HTTP status, so they cannot leak a
    URL, password or token.
    """
    helper_columns = ("http_status", "has_payload", "fallback_status")
    http_message = F.concat(
        F.lit("El servicio respondió HTTP "), F.col("http_status").cast("string")
    )
    error_kind = _classify_error()
    error_message = F.coalesce(
        F.when(error_kind == "http", http_message),
        translate_codes(error_kind, _ERROR_MESSAGES),
    )
    explanations = {
        "description": F.when(
            F.col("status") != ERROR, translate_codes("test_id", DESCRIPTIONS)
        ),
        "error_kind": error_kind,
        "error_message": error_message,
        "advice": F.when(_needs_remediation(), translate_codes("test_id", ADVICE)),
    }
    findings_df = build_findings(observations, suite, *extra_columns, *helper_columns)
    return findings_df.withColumns(explanations).drop(*helper_columns)


def _classify_error() -> Column:
    return (
        F.when(F.col("status") == ERROR, "exception")
        .when(F.col("status") != FAILED, None)
        .when(F.col("test_id") == _CREDENTIALS_CHECK, "no_credentials")
        .when(~is_success(F.col("http_status")), "http")
        .when(is_sign_in(), "no_token")
    )


def _needs_remediation() -> Column:
    """Return whether an exposure is confirmed, excluding reads and listings that found no objects."""
    listing_succeeded = is_success(F.col("http_status"))
    found_objects = F.when(
        listing_succeeded, fill_null("has_payload", False)
    ).otherwise(is_success(F.col("fallback_status")))
    return is_confirmed() & (
        ~F.col("test_id").isin(READ_CHECK, LIST_CHECK) | found_objects
    )
