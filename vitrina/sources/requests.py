"""The shop API's request log (``solicitudes``): routes, bodies and validation rules.

Bodies are JSON text. They are read with ``from_json`` into ``map<string,string>``: a key
that is present with JSON ``null`` maps to NULL (so "absent" and "null" stay apart), and
nested arrays and objects keep their JSON text for a second ``from_json``. A body that is
not a JSON object parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALES_ROUTE = "/api/post/ventas_feria"
ALLOTMENT_ROUTE = "/api/post/inventario_feria"
PRODUCTS_ROUTE = "/api/v2/productos"
PRODUCT_ROUTE_PATTERN = r"^/api/v2/productos/([0-9]+)$"
ROLE_ROUTE = "/api/usuario/update-role"
LOGIN_ROUTE = "/api/usuario/last-login"
PROFILE_ROUTE = "/api/usuario/profile"
VALIDATE_ROUTE = "/api/usuario/validar"

FAIR_EDIT_PATTERN = r"^/api/put/feria/([0-9]+)$"
FAIR_DELETE_PATTERN = r"^/api/del/ferias/([0-9]+)$"
CATEGORY_EDIT_PATTERN = r"^/api/v2/categorias/([0-9]+)$"
BRAND_EDIT_PATTERN = r"^/api/v2/marcas/([0-9]+)$"

# Roles a role change may set.
ALLOWED_ROLES = ("user", "admin", "webmaster")

# Message stored with each rejection code.
REJECTION_MESSAGES = {
    "json": "el cuerpo no es un objeto JSON",
    "feria_id": "falta el id de la feria",
    "ventas": "las ventas deben ser una lista",
    "productos": "los productos deben ser una lista",
    "clave": "falta el id o el e-mail del usuario",
    "rol": "falta el rol",
    "rol_invalido": "rol no permitido",
    "email": "falta el e-mail",
    "vacio": "no hay campos para actualizar",
    "nombre": "el nombre debe ser texto",
    "fecha": "la fecha no existe o no tiene la forma AAAA-MM-DD",
    "id": "el id no existe",
    "padre_id": "la categoría padre no existe",
    "repetido": "otro registro ya tiene o pidió ese nombre",
}


def rejection_message(code: Column) -> Column:
    """Human-readable message for a rejection code."""
    return F.create_map(*[x for k, v in REJECTION_MESSAGES.items() for x in (F.lit(k), F.lit(v))])[code]


def distinct_requests(solicitudes: DataFrame) -> DataFrame:
    """Each logged request once: rows shipped twice are exact copies."""
    return solicitudes.distinct()


def body_map(c: Column | str = "cuerpo") -> Column:
    """The body as ``map<string,string>``; NULL when it is not a JSON object."""
    col = F.col(c) if isinstance(c, str) else c
    return F.from_json(col, "map<string,string>")


def has(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def given(m: Column, key: str) -> Column:
    """The field is present, not null, not 0 and not empty."""
    v = m[key]
    return v.isNotNull() & ~v.isin("0", "")


def is_json_array(text: Column) -> Column:
    return F.json_array_length(text).isNotNull()


def json_type(key: str, body: Column | str = "cuerpo") -> Column:
    """How a field of a JSON object was sent: ``ARRAY``, ``STRING``, ``OBJECT``, ``BIGINT``, ``VOID`` (null)
    and so on; NULL when it is absent. The parsed map cannot tell a list from text that holds one."""
    value = F.try_variant_get(F.try_parse_json(F.col(body) if isinstance(body, str) else body), f"$.{key}", "variant")
    return F.substring_index(F.schema_of_variant(value), "<", 1)


def sent_as_array(m: Column, key: str, body: Column | str = "cuerpo") -> Column:
    """The field is a JSON array, not text that holds one; ``m`` is the parsed body."""
    return F.coalesce(is_json_array(m[key]) & (json_type(key, body) == "ARRAY"), F.lit(False))


def id_in_route(pattern: str, ruta: Column | str = "ruta") -> Column:
    """The id at the end of a route, by one of the patterns above; NULL for other routes."""
    col = F.col(ruta) if isinstance(ruta, str) else ruta
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, 1).try_cast("long"))


def product_id_in_route(ruta: Column | str = "ruta") -> Column:
    """The trailing product id of ``/api/v2/productos/{id}``; NULL for other routes."""
    return id_in_route(PRODUCT_ROUTE_PATTERN, ruta)


def query_param(name: str, ruta: Column | str = "ruta") -> Column:
    """Value of a query-string parameter of the route; NULL when the parameter is absent."""
    col = F.col(ruta) if isinstance(ruta, str) else ruta
    pattern = rf"[?&]{name}=([^&]*)"
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, 1))


def route_path(ruta: Column | str = "ruta") -> Column:
    col = F.col(ruta) if isinstance(ruta, str) else ruta
    return F.regexp_replace(col, r"\?.*$", "")


def with_body(requests: DataFrame, name: str = "_body") -> DataFrame:
    """Parse each request body once into a ``map<string,string>`` column."""
    return requests.withColumn(name, body_map("cuerpo"))


def validation_code(metodo: Column, ruta: Column, m: Column) -> Column:
    """First failing rule of a request, NULL when it passes.

    ``json`` – POST/PUT body is not a JSON object; sales and allotment posts: ``feria_id``
    missing (absent, null, 0 or empty), then ``ventas`` / ``productos`` not an array;
    role change: ``clave`` (neither userId nor email), ``rol`` (missing or empty),
    ``rol_invalido``; last login: ``email``; profile and validation: ``email`` missing from
    the query; product update: ``vacio`` (no field at all). ``m`` is the parsed body
    (:func:`body_map`) of the column ``cuerpo``.
    """
    path = route_path(ruta)
    needs_body = metodo.isin("POST", "PUT")
    role = m["role"]
    return (F.when(needs_body & m.isNull(), F.lit("json"))
             .when((path == SALES_ROUTE) & ~given(m, "feria_id"), F.lit("feria_id"))
             .when((path == SALES_ROUTE) & ~sent_as_array(m, "ventas"), F.lit("ventas"))
             .when((path == ALLOTMENT_ROUTE) & ~given(m, "feria_id"), F.lit("feria_id"))
             .when((path == ALLOTMENT_ROUTE) & ~sent_as_array(m, "productos"), F.lit("productos"))
             .when((path == ROLE_ROUTE) & ~given(m, "userId") & ~given(m, "email"), F.lit("clave"))
             .when((path == ROLE_ROUTE) & (role.isNull() | (role == "")), F.lit("rol"))
             .when((path == ROLE_ROUTE) & ~role.isin(*ALLOWED_ROLES), F.lit("rol_invalido"))
             .when((path == LOGIN_ROUTE) & (m["email"].isNull() | (m["email"] == "")), F.lit("email"))
             .when(path.isin(PROFILE_ROUTE, VALIDATE_ROUTE) & query_param("email", ruta).isNull(), F.lit("email"))
             .when((metodo == "PUT") & ruta.rlike(PRODUCT_ROUTE_PATTERN) & (F.size(F.map_keys(m)) == 0),
                   F.lit("vacio")))


def payload_validation(solicitudes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every distinct request with ``valido`` and its first failing rule, split into the
    valid requests and the rejected ones (with their code)."""
    checked = (with_body(distinct_requests(solicitudes))
               .withColumn("codigo", validation_code(F.col("metodo"), F.col("ruta"), F.col("_body")))
               .drop("_body"))
    valid = checked.filter(F.col("codigo").isNull()).drop("codigo")
    rejected = (checked.filter(F.col("codigo").isNotNull())
                       .withColumn("mensaje", rejection_message(F.col("codigo"))))
    report = checked.select("solicitud_id", "ruta", F.col("codigo").isNull().alias("valido"), "codigo")
    return report, valid, rejected


def sale_lines(solicitudes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sale lines from logged sale requests, and the rejected requests with a reason.

    Valid body: a JSON object with ``feria_id`` given and ``ventas`` an array. Each array
    element becomes one line (``linea`` is its 0-based position); quantities sent as numeric
    text are read as numbers, other text as NULL.
    """
    reqs = distinct_requests(solicitudes.filter((F.col("metodo") == "POST") & (F.col("ruta") == SALES_ROUTE)))
    return sale_lines_of(reqs)


def sale_lines_of(reqs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`sale_lines` for requests already restricted to the sales route."""
    coded = with_body(reqs).withColumn("motivo", validation_code(F.col("metodo"), F.col("ruta"), F.col("_body")))
    rejected = (coded.filter(F.col("motivo").isNotNull()).drop("_body")
                     .withColumn("mensaje", rejection_message(F.col("motivo"))))
    m = F.col("_body")
    # Invalid requests explode an empty list instead of being filtered out first: a filter on
    # the rule would be pushed below the parse and parse every body once per rule.
    items = F.when(F.col("motivo").isNull(), F.from_json(m["ventas"], "array<string>"))
    lines = (coded.select("solicitud_id", "recibido_en", m["feria_id"].try_cast("long").alias("feria_id"),
                          F.posexplode(items).alias("linea", "e"))
                  .withColumn("em", F.from_json("e", "map<string,string>"))
                  .select("solicitud_id", F.col("linea").cast("int").alias("linea"), "feria_id",
                          F.col("em")["producto_id"].try_cast("long").alias("producto_id"),
                          F.col("em")["cantidad"].try_cast("int").alias("cantidad"),
                          F.col("em")["medio_pago"].alias("medio_pago"),
                          "recibido_en"))
    return lines, rejected
