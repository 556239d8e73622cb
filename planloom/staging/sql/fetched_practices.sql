-- The practice records, with scalars as text and lists in one spelling.
SELECT
    run_date,
    fetched_at,
    response_id,
    pos,
    id,
    r ->> 'discipline_code' AS discipline_code,
    r ->> 'title' AS title,
    r ->> 'year' AS year,
    r ->> 'authors' AS authors,
    r ->> 'op_leader' AS op_leader,
    r ->> 'language' AS language,
    r ->> 'qualification' AS qualification,
    r ->> 'kind_of_practice' AS kind_of_practice,
    r ->> 'type_of_practice' AS type_of_practice,
    r ->> 'way_of_doing_practice' AS way_of_doing_practice,
    r ->> 'format_practice' AS format_practice,
    r ->> 'features_content_and_internship' AS features_content_and_internship,
    r ->> 'features_internship' AS features_internship,
    r ->> 'additional_reporting_materials' AS additional_reporting_materials,
    r ->> 'form_of_certification_tools' AS form_of_certification_tools,
    r ->> 'passed_great_mark' AS passed_great_mark,
    r ->> 'passed_good_mark' AS passed_good_mark,
    r ->> 'passed_satisfactorily_mark' AS passed_satisfactorily_mark,
    r ->> 'not_passed_mark' AS not_passed_mark,
    r ->> 'evaluation_tools_current_control' AS evaluation_tools_current_control,
    r ->> 'prac_isu_id' AS prac_isu_id,
    r ->> 'ze_v_sem' AS ze_v_sem,
    r ->> 'evaluation_tools_v_sem' AS evaluation_tools_v_sem,
    r ->> 'number_of_semesters' AS number_of_semesters,
    r ->> 'practice_base' AS practice_base,
    r ->> 'structural_unit' AS structural_unit,
    nullif(json_normalize(r -> 'editors')::TEXT, 'null') AS editors,
    nullif(json_normalize(r -> 'bibliographic_reference')::TEXT, 'null') AS bibliographic_reference,
    nullif(json_normalize(r -> 'prerequisites')::TEXT, 'null') AS prerequisites,
    nullif(json_normalize(r -> 'outcomes')::TEXT, 'null') AS outcomes
FROM page_records
WHERE endpoint = 'practice'
