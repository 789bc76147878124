-- SQL functions over a tracker's tables.  Stages are named by uid and elements by code.
-- Text must be a number where one is read; anything else fails the statement.

CREATE OR REPLACE TEMPORARY FUNCTION number_of(value STRING) RETURNS DECIMAL(18, 6)
COMMENT 'A cell''s text as a number'
RETURN CASE WHEN value IS NOT NULL THEN
    coalesce(try_cast(value AS DECIMAL(18, 6)), CAST(raise_error('not a number: ' || value) AS DECIMAL(18, 6))) END;

CREATE OR REPLACE TEMPORARY FUNCTION integer_of(value STRING) RETURNS BIGINT
COMMENT 'A cell''s text as a whole number'
RETURN CASE WHEN value IS NOT NULL THEN
    coalesce(try_cast(value AS BIGINT), CAST(raise_error('not an integer: ' || value) AS BIGINT)) END;

CREATE OR REPLACE TEMPORARY FUNCTION number_text(number DECIMAL(18, 6)) RETURNS STRING
COMMENT 'A number as cells hold it: without trailing zeros'
RETURN regexp_replace(CAST(number AS STRING), '[.]?0*$', '');

CREATE OR REPLACE TEMPORARY FUNCTION visit_counts(stage STRING)
RETURNS TABLE (programinstanceid BIGINT, visits BIGINT, newest TIMESTAMP_NTZ)
COMMENT 'Live visits of a stage and their newest stamp, per case that has any'
RETURN SELECT v.programinstanceid, v.visits, v.newest
       FROM tracker_stage_visits v WHERE v.stage_uid = stage;

CREATE OR REPLACE TEMPORARY FUNCTION first_visit_values(stage STRING, element STRING)
RETURNS TABLE (programinstanceid BIGINT, value STRING, lastupdated TIMESTAMP_NTZ)
COMMENT 'What the first live visit of a stage recorded for an element, per case whose first visit did'
RETURN SELECT v.programinstanceid, c.value, c.lastupdated
       FROM tracker_stage_visits v JOIN tracker_cells c ON c.programstageinstanceid = v.first_visit.id
       WHERE v.stage_uid = stage AND c.code = element;

CREATE OR REPLACE TEMPORARY FUNCTION last_visit_values(stage STRING, element STRING)
RETURNS TABLE (programinstanceid BIGINT, value STRING, lastupdated TIMESTAMP_NTZ)
COMMENT 'What the last live visit of a stage recorded for an element; an undated visit is last'
RETURN SELECT v.programinstanceid, c.value, c.lastupdated
       FROM tracker_stage_visits v JOIN tracker_cells c ON c.programstageinstanceid = v.last_visit.id
       WHERE v.stage_uid = stage AND c.code = element;

CREATE OR REPLACE TEMPORARY FUNCTION visit_values(stage STRING, element STRING)
RETURNS TABLE (programinstanceid BIGINT, programstageinstanceid BIGINT, executiondate TIMESTAMP_NTZ,
               value STRING, lastupdated TIMESTAMP_NTZ)
COMMENT 'What all live visits of a stage recorded for an element'
RETURN SELECT v.programinstanceid, v.programstageinstanceid, v.executiondate, c.value, c.lastupdated
       FROM tracker_visits v JOIN tracker_cells c USING (programstageinstanceid)
       WHERE v.stage_uid = stage AND c.code = element;

CREATE OR REPLACE TEMPORARY FUNCTION visit_value_sums(stage STRING, element STRING)
RETURNS TABLE (programinstanceid BIGINT, total BIGINT, newest TIMESTAMP_NTZ)
COMMENT 'Sum of an element over the live visits of a stage, per case that recorded it'
RETURN SELECT programinstanceid, sum(integer_of(value)), max(lastupdated)
       FROM visit_values(stage, element) GROUP BY programinstanceid;

CREATE OR REPLACE TEMPORARY FUNCTION visit_value_matches(stage STRING, element STRING, wanted STRING)
RETURNS TABLE (programinstanceid BIGINT, matches BIGINT, newest TIMESTAMP_NTZ)
COMMENT 'Live visits of a stage that recorded exactly this text for an element, per case with any'
RETURN SELECT programinstanceid, count(*), max(lastupdated)
       FROM visit_values(stage, element) WHERE value = wanted GROUP BY programinstanceid;
