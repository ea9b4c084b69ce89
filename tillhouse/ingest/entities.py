"""The nine entities in a delivery. Their fields and validation rules are derived from their table definitions."""

from dataclasses import dataclass

from tillhouse.model import store
from tillhouse.model.spec import Field, Table, text

_FLAG_LENGTH = 10


@dataclass(frozen=True)
class Entity:
    """An input record type and its target table.

    Attributes:
        blank_key: SQL condition that is true when a record's identifying field is missing.
    """

    table: Table
    blank_key: str = "false"

    @property
    def name(self) -> str:
        return self.table.short_name

    @property
    def fields(self) -> tuple[Field, ...]:
        """The input fields in file order, excluding the surrogate key and load date. Booleans arrive as text."""
        return tuple(
            (
                text(field.name, _FLAG_LENGTH, required=False)
                if field.type == "boolean"
                else field
            )
            for field in self.table.fields
            if field.name not in (self.table.key, "loaded_on")
        )

    @property
    def staging_table(self) -> Table:
        return Table(f"staged_{self.name}", self.fields)


CATEGORY = Entity(store.CATEGORY, blank_key="coalesce(category_name, '') = ''")
SUBCATEGORY = Entity(store.SUBCATEGORY, blank_key="coalesce(subcategory_name, '') = ''")
PRODUCT = Entity(store.PRODUCT, blank_key="public_id IS NULL")
ADDRESS = Entity(store.ADDRESS, blank_key="coalesce(address_line, '') = ''")
CUSTOMER = Entity(store.CUSTOMER, blank_key="email IS NULL")
CUSTOMER_ADDRESSES = Entity(store.CUSTOMER_ADDRESSES)
SALE = Entity(store.SALE)
SALE_PRODUCTS = Entity(store.SALE_PRODUCTS)
STATUS_UPDATE = Entity(store.STATUS_UPDATE)

# Parents load in an earlier stage than their children; entities within a stage load concurrently.
LOAD_STAGES = (
    (CATEGORY, ADDRESS),
    (SUBCATEGORY, CUSTOMER),
    (PRODUCT, CUSTOMER_ADDRESSES, SALE),
    (SALE_PRODUCTS, STATUS_UPDATE),
)
ENTITIES = tuple(entity for stage in LOAD_STAGES for entity in stage)
ENTITY_NAMES = [entity.name for entity in ENTITIES]
