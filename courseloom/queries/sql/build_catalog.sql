-- uses: described_sections
SELECT site_id, term_id, course_id, subject, number, title, description,
    list(section_id ORDER BY crn NULLS FIRST, sec NULLS FIRST, section_id) AS section_ids,
    list(struct_pack(crn, sec, days := coalesce(days, []))
        ORDER BY crn NULLS FIRST, sec NULLS FIRST) AS sections
FROM described_sections
GROUP BY ALL
