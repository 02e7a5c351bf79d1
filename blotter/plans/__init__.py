"""Jobs: each function takes a Spark session and the folder holding the source tables.

Jobs that write tables write them under a fresh folder inside the shared
checkpoint folder (``spark.checkpoint.dir``) and return a DataFrame over what
they wrote or computed.
"""

import importlib

# Job name -> "module:function" within blotter.plans.
JOBS = {
    
    
    
    
    "dispatch_name_parts": "dispatch_fields:dispatch_name_parts", "organisation_parties": "dispatch_fields:organisation_parties",
    "route_dispatch_persons": "dispatch_fields:route_dispatch_persons", "recode_roles": "dispatch_fields:recode_roles",
    "recode_race": "dispatch_fields:recode_race", "coerce_numbers": "dispatch_fields:coerce_numbers",
    "coerce_booleans": "dispatch_fields:coerce_booleans", "extract_years": "dispatch_fields:extract_years",
    "standardize_identifiers": "dispatch_fields:standardize_identifiers", "personnel_badges": "dispatch_fields:personnel_badges",
    "officer_labels": "dispatch_fields:officer_labels", "date_parts": "dispatch_fields:date_parts",
    "standardize_addresses": "dispatch_fields:standardize_addresses", "keyed_sample": "dispatch_fields:keyed_sample",
    
    "unit_response_times": "dispatch_stats:unit_response_times", "officer_workload": "dispatch_stats:officer_workload",
    "call_volume_by_zone_day": "dispatch_stats:call_volume_by_zone_day",
    "call_type_outcomes": "dispatch_stats:call_type_outcomes", "repeat_addresses": "dispatch_stats:repeat_addresses",
    "dispatch_graph": "dispatch_graph:dispatch_graph", "dispatch_mirror": "dispatch_graph:dispatch_mirror",
    "dispatch_stream_load": "streams:dispatch_stream_load", "dispatch_persons_stream_load": "streams:dispatch_persons_stream_load",
    "booking_times": "jail:booking_times", "stay_quantiles": "jail:stay_quantiles", "frequent_subjects": "jail:frequent_subjects",
    "jail_population_daily": "jail:jail_population_daily", "jail_name_parts": "jail:jail_name_parts",
    "jail_name_all_middles": "jail:jail_name_all_middles", "jail_name_suffixes": "jail:jail_name_suffixes",
    "standardize_measures": "jail:standardize_measures", "booking_officer_roles": "jail:booking_officer_roles",
    "booking_charge_summary": "jail:booking_charge_summary", "conform_types": "jail:conform_types",
    "jail_booking_graph": "jail:jail_booking_graph", "charge_sentence_graph": "jail:charge_sentence_graph",
    "graph_snapshot_sync": "jail:graph_snapshot_sync",
    "entity_ids": "courts:entity_ids", "defendant_case_counts": "courts:defendant_case_counts",
    "defendant_name_parts": "courts:defendant_name_parts", "court_charge_entities": "courts:court_charge_entities",
    "court_case_graph": "courts:court_case_graph",
    "explode_related_ids": "cad:explode_related_ids", "move_bracket_notes": "cad:move_bracket_notes",
    "cad_repair_export": "cad:cad_repair_export", "split_street_addresses": "cad:split_street_addresses",
    "recode_channels": "cad:recode_channels", "surrogate_row_ids": "cad:surrogate_row_ids",
    "connected_person_groups": "cad:connected_person_groups", "call_subject_graph": "cad:call_subject_graph",
    
    
    
    "photo_lookup_first": "photos:photo_lookup_first", "photo_lookup_audit": "photos:photo_lookup_audit",
    "flat_entity_load": "records:flat_entity_load", "justice_record_graph": "records:justice_record_graph",
    "health_visit_graph": "records:health_visit_graph",
    "arrest_incident_graph": "police:arrest_incident_graph", "police_report_graph": "police:police_report_graph",
    "booking_home_graph": "police:booking_home_graph", "group_membership_graph": "police:group_membership_graph",
    "dispatch_graph_stream": "streams:dispatch_graph_stream",
    "person_cross_source_links": "people:person_cross_source_links", "person_resolution": "people:person_resolution",
    "master_person_index": "people:master_person_index", "person_timeline": "people:person_timeline",
    "rebooking_rates": "jail:rebooking_rates", "link_review_scores": "people:link_review_scores",
    "high_utilizers": "health:high_utilizers", "visit_booking_followups": "health:visit_booking_followups",
    "research_release": "health:research_release",
    "edge_rule_check": "people:edge_rule_check", "person_match_model": "matching:person_match_model",
}


def job(name: str):
    """The job function registered under ``name``."""
    module, fn = JOBS[name].split(":")
    return getattr(importlib.import_module(f"blotter.plans.{module}"), fn)


def run(spark, name: str, tables: str, **params):
    """Run one job by name over the tables in ``tables`` with keyword parameters."""
    return job(name)(spark, tables, **params)
