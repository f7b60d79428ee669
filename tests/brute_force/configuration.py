"""Reference implementations of the configuration audits and data contract validation."""

from tests.brute_force.basics import get_nested, canonical, first_true

CALCULUS_TYPES = (
    """execution_id uniqe concatetation field_mapping file_name file_landing_date
    column_name column_type_data column_index_position_map column_value""".split()
)
ATTRIBUTES = ("atributo_nombre", "atributo_tipo", "atributo_posicion", "atributo_valor")


def flow_registry(tables):
    for tag, flow in tables.flows.items():
        stages = tables.stage_names(tag) if tag in tables.runnable else None
        metadata = (
            tables.kind(tag),
            tables.base_path(tag),
            tag in tables.all_tags,
            tables.flow_status(tag),
        )
        yield tag, flow["enabled"], flow["domain"], *metadata, stages


def endpoint_catalog_merge(tables):
    for selection, groups in (
        ("default", ("direct", "status")),
        ("every", tuple(tables.api("core"))),
    ):
        for name, definitions in tables.definitions(groups).items():
            distinct_count = len(set(map(canonical, definitions)))
            resolved = definitions[0] if distinct_count == 1 else {}
            yield selection, name, len(
                definitions
            ), distinct_count, distinct_count > 1, *map(
                resolved.get, ("tag", "type", "method", "url")
            )


def stage_templates(tables):
    headers = [f"{name}: {value}" for name, value in sorted(tables.headers.items())]
    for tag in tables.runnable:
        for stage_number, (stage, name, endpoint) in enumerate(tables.stages(tag), 1):
            request = [
                endpoint.get(field) for field in ("url", "method", "result_data")
            ]
            templates = endpoint.get(
                "body_templante", endpoint.get("body_template")
            ), endpoint.get("params_template")
            for key, server in tables.api("servers").items():
                settings = (
                    tables.base_url(server),
                    headers,
                    tables.base_path(tag),
                    server["relative_path"],
                )
                yield tag, key, stage, stage_number, name, *request, *settings, *map(
                    canonical, templates
                )


def load_contracts(tables):
    return {
        key: value
        for key, value in tables.config.items()
        if key.startswith("contracts/") and key.lower().endswith(".json")
    }


def get_direct_dependencies(contract, name):
    declared = list(contract["technical_columns"])
    existing_names = {
        column["name"] for column in contract["columns"]
    } | contract.keys()
    return {
        dep
        for dep in contract["technical_columns"][name].get("columns", [])
        if dep in declared
        and (declared.index(dep) < declared.index(name) or dep not in existing_names)
    }


def _get_transitive_dependencies(contract, name):
    deps = get_direct_dependencies(contract, name)
    for _ in contract["technical_columns"]:
        deps = deps.union(*(get_direct_dependencies(contract, dep) for dep in deps))
    return deps


def _get_dependency_depth(contract, name):
    if any(
        dep in _get_transitive_dependencies(contract, dep)
        for dep in _get_transitive_dependencies(contract, name)
    ):
        return None
    return max(
        (
            _get_dependency_depth(contract, dep) + 1
            for dep in get_direct_dependencies(contract, name)
        ),
        default=0,
    )


def technical_column_dependencies(tables):
    for key, contract in load_contracts(tables).items():
        for name, definition in (
            get_nested(contract, "technical_columns") or {}
        ).items():
            deps = _get_transitive_dependencies(contract, name)
            yield key, name, definition["calculus_type"], sorted(
                deps
            ), name in deps, _get_dependency_depth(contract, name)


def get_valid_contracts(tables):
    invalid_keys = {
        row[0]
        for row in technical_column_dependencies(tables)
        if row[4] or row[2] not in CALCULUS_TYPES
    }
    return {
        key: contract
        for key, contract in load_contracts(tables).items()
        if get_nested(contract, "source") and key not in invalid_keys
    }


def contract_output_schemas(tables):
    technical_types = {
        "cargue_fecha": "timestamp",
        "archivo_fecha": "timestamp",
        "atributo_posicion": "bigint",
    }
    for key, contract in get_valid_contracts(tables).items():
        partition_positions = {
            name: pos
            for pos, name in enumerate(contract["output"]["iceberg"]["partition_by"], 1)
        }
        business_columns = {column["name"]: column for column in contract["columns"]}
        for output, base_columns in (("core", business_columns), ("atts", ATTRIBUTES)):
            selected_technical = contract[f"output_{output}"]["technical_col_keep"]
            for name in {*base_columns, *selected_technical}:
                origin = first_true(
                    attribute=output == "atts" and name in base_columns,
                    technical=name in selected_technical
                    and name in contract["technical_columns"],
                    undefined=name in selected_technical,
                    source=get_nested(business_columns, name, "source_column"),
                    constant=True,
                )
                data_type = technical_types.get(name, "string")
                if origin in ("source", "constant"):
                    data_type = {"integer": "bigint", "timestamp": "timestamp"}.get(
                        business_columns[name]["type"], "string"
                    )
                yield key, output, name, origin, data_type, partition_positions.get(
                    name
                )
