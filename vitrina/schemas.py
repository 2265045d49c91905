"""Declared schemas of the shop's tables and the constraints the shop declares on them.

Each table is a Spark ``StructType``; the constraint lists below are plain data that the
quality jobs turn into checks, so adding a rule never needs new code.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampType()
_D = T.DateType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATEGORIAS = _struct(
    ("id", _I), ("nombre", _S), ("descripcion", _S), ("slug", _S), ("padre_id", _I),
    ("activo", _B), ("orden", _I), ("imagen", _S), ("created_at", _TS), ("updated_at", _TS),
)

MARCAS = _struct(
    ("id", _I), ("nombre", _S), ("descripcion", _S), ("logo", _S), ("activo", _B),
    ("created_at", _TS), ("updated_at", _TS),
)

IMPRESORAS = _struct(
    ("id", _I), ("nombre", _S), ("marca", _S), ("modelo", _S), ("especificaciones", _S),
    ("activo", _B), ("created_at", _TS), ("updated_at", _TS),
)

ATRIBUTOS = _struct(
    ("id", _I), ("nombre", _S), ("tipo", _S), ("opciones", T.ArrayType(_S)), ("unidad", _S),
    ("obligatorio", _B), ("activo", _B), ("orden", _I), ("created_at", _TS),
)

PRODUCTOS = _struct(
    ("id", _L), ("nombre", _S), ("imagen", _S), ("filamento", _S), ("gramos", _dec(8, 2)),
    ("horas", _dec(8, 2)), ("total", _dec(10, 2)), ("impresora_id", _I), ("categoria_id", _I),
    ("marca_id", _I), ("sku", _S), ("descripcion_corta", _S), ("descripcion_larga", _S),
    ("precio_publico", _dec(10, 2)), ("precio_oferta", _dec(10, 2)), ("stock_actual", _I),
    ("stock_minimo", _I), ("peso", _dec(8, 3)), ("activo", _B), ("destacado", _B), ("nuevo", _B),
    ("slug", _S), ("tags", T.ArrayType(_S)), ("galeria_imagenes", T.ArrayType(_S)),
    ("created_at", _TS), ("updated_at", _TS),
)

PRODUCTO_ATRIBUTOS = _struct(
    ("id", _L), ("producto_id", _L), ("atributo_id", _I), ("valor", _S), ("created_at", _TS),
)

PRODUCTO_RESENAS = _struct(
    ("id", _L), ("producto_id", _L), ("usuario_id", _L), ("nombre_cliente", _S),
    ("calificacion", _I), ("comentario", _S), ("aprobado", _B), ("created_at", _TS),
)

USUARIOS = _struct(
    ("id", _L), ("nombre", _S), ("email", _S), ("password", _S), ("rol", _S), ("activo", _B),
    ("created_at", _TS), ("updated_at", _TS), ("last_login", _TS),
)

FERIAS = _struct(
    ("id", _L), ("nombre", _S), ("fecha_inicio", _D), ("fecha_fin", _D), ("ubicacion", _S),
    ("descripcion", _S), ("activo", _B), ("created_at", _TS), ("updated_at", _TS),
)

FERIA_PRODUCTOS = _struct(
    ("id", _L), ("feria_id", _L), ("producto_id", _L), ("cantidad", _I),
    ("precio_feria", _dec(10, 2)), ("vendido", _B), ("created_at", _TS),
)

VENTAS_FERIA = _struct(
    ("id", _L), ("feria_id", _L), ("producto_id", _L), ("cantidad_vendida", _I),
    ("precio_unitario", _dec(10, 2)), ("total_venta", _dec(10, 2)), ("fecha_venta", _TS),
    ("metodo_pago", _S), ("notas", _S),
)

SOLICITUDES = _struct(
    ("solicitud_id", _L), ("recibido_en", _TS), ("metodo", _S), ("ruta", _S),
    ("usuario_email", _S), ("cuerpo", _S),
)

DIMENSIONES = _struct(
    ("producto_id", _L), ("largo", _dec(8, 2)), ("ancho", _dec(8, 2)), ("alto", _dec(8, 2)),
    ("unidad", _S), ("scale", _dec(8, 2)), ("created_at", _TS),
)

USUARIOS_AUTORIZADOS = _struct(("id", _L), ("email", _S), ("created_at", _TS))

TABLES: dict[str, T.StructType] = {
    "categorias": CATEGORIAS,
    "marcas": MARCAS,
    "impresoras": IMPRESORAS,
    "atributos": ATRIBUTOS,
    "productos": PRODUCTOS,
    "producto_atributos": PRODUCTO_ATRIBUTOS,
    "producto_resenas": PRODUCTO_RESENAS,
    "usuarios": USUARIOS,
    "ferias": FERIAS,
    "feria_productos": FERIA_PRODUCTOS,
    "ventas_feria": VENTAS_FERIA,
    "solicitudes": SOLICITUDES,
    "solicitudes_admin": SOLICITUDES,
    "dimensiones": DIMENSIONES,
    "usuarios_autorizados": USUARIOS_AUTORIZADOS,
}

# Lookup tables whose size does not grow with the business.
FIXED_TABLES = ("categorias", "marcas", "impresoras", "atributos")

# The shop's tables with an ``id`` primary key, in dependency order.
KEYED_TABLES = (
    "productos", "categorias", "marcas", "impresoras", "atributos", "producto_atributos",
    "producto_resenas", "usuarios", "ferias", "feria_productos", "ventas_feria",
)

# Foreign keys as (child table, column, parent table); the parent column is always ``id``.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("productos", "categoria_id", "categorias"),
    ("productos", "marca_id", "marcas"),
    ("productos", "impresora_id", "impresoras"),
    ("categorias", "padre_id", "categorias"),
    ("producto_atributos", "producto_id", "productos"),
    ("producto_atributos", "atributo_id", "atributos"),
    ("producto_resenas", "producto_id", "productos"),
    ("producto_resenas", "usuario_id", "usuarios"),
    ("feria_productos", "feria_id", "ferias"),
    ("feria_productos", "producto_id", "productos"),
    ("ventas_feria", "feria_id", "ferias"),
    ("ventas_feria", "producto_id", "productos"),
)

# Referential actions on delete, as the shop declares them: (child, column, parent, action).
ON_DELETE: tuple[tuple[str, str, str, str], ...] = (
    ("categorias", "padre_id", "categorias", "SET NULL"),
    ("productos", "categoria_id", "categorias", "SET NULL"),
    ("productos", "marca_id", "marcas", "SET NULL"),
    ("productos", "impresora_id", "impresoras", "SET NULL"),
    ("producto_atributos", "producto_id", "productos", "CASCADE"),
    ("producto_atributos", "atributo_id", "atributos", "CASCADE"),
    ("producto_resenas", "producto_id", "productos", "CASCADE"),
    ("producto_resenas", "usuario_id", "usuarios", "SET NULL"),
    ("feria_productos", "feria_id", "ferias", "CASCADE"),
    ("feria_productos", "producto_id", "productos", "CASCADE"),
    ("ventas_feria", "feria_id", "ferias", "CASCADE"),
    ("ventas_feria", "producto_id", "productos", "CASCADE"),
)

# Child tables removed with a deleted product (cascade).
PRODUCT_CASCADE = tuple(c for c, _, p, a in ON_DELETE if p == "productos" and a == "CASCADE")

# Declared NOT NULL columns (besides the primary keys).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "usuarios": ("nombre", "email", "password"),
    "categorias": ("nombre", "slug"),
    "marcas": ("nombre",),
    "impresoras": ("nombre",),
    "atributos": ("nombre", "tipo"),
    "productos": ("nombre",),
    "producto_atributos": ("producto_id", "atributo_id", "valor"),
    "producto_resenas": ("producto_id", "nombre_cliente", "calificacion"),
    "ferias": ("nombre",),
    "feria_productos": ("feria_id", "producto_id"),
    "ventas_feria": ("feria_id", "producto_id", "cantidad_vendida", "precio_unitario", "total_venta"),
}

# Declared UNIQUE keys (single columns and column pairs).
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "usuarios": (("email",),),
    "categorias": (("nombre",), ("slug",)),
    "marcas": (("nombre",),),
    "productos": (("sku",), ("slug",)),
    "producto_atributos": (("producto_id", "atributo_id"),),
}

# Declared value sets of ENUM columns.
ALLOWED_VALUES: dict[str, dict[str, tuple[str, ...]]] = {
    "usuarios": {"rol": ("admin", "usuario", "vendedor")},
    "atributos": {"tipo": ("texto", "numero", "booleano", "seleccion", "multiple")},
}

# Declared inclusive value ranges (CHECK constraints).
VALUE_RANGES: dict[str, dict[str, tuple[int, int]]] = {
    "producto_resenas": {"calificacion": (1, 5)},
}

# Declared maximum text lengths (VARCHAR(n)).
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "usuarios": {"nombre": 100, "email": 150, "password": 255},
    "categorias": {"nombre": 100, "slug": 100, "imagen": 255},
    "marcas": {"nombre": 100, "logo": 255},
    "impresoras": {"nombre": 100, "marca": 100, "modelo": 100},
    "atributos": {"nombre": 100, "unidad": 20},
    "productos": {"nombre": 200, "imagen": 255, "filamento": 100, "sku": 50, "slug": 255},
    "producto_resenas": {"nombre_cliente": 100},
    "ferias": {"nombre": 200, "ubicacion": 255},
    "ventas_feria": {"metodo_pago": 50},
}

# Product columns added by the catalogue migration, with the default given to existing rows.
PRODUCT_MIGRATION_COLUMNS: dict[str, tuple[T.DataType, object]] = {
    "sku": (_S, None),
    "descripcion_corta": (_S, None),
    "descripcion_larga": (_S, None),
    "precio_publico": (_dec(10, 2), None),
    "precio_oferta": (_dec(10, 2), None),
    "stock_actual": (_I, 0),
    "stock_minimo": (_I, 0),
    "peso": (_dec(8, 3), None),
    "activo": (_B, True),
    "destacado": (_B, False),
    "nuevo": (_B, False),
    "slug": (_S, None),
    "tags": (T.ArrayType(_S), None),
    "galeria_imagenes": (T.ArrayType(_S), None),
    "categoria_id": (_I, None),
    "marca_id": (_I, None),
    "created_at": (_TS, None),
    "updated_at": (_TS, None),
}
