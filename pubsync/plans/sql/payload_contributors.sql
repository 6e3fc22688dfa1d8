-- uses: current_records, record_people, work_sponsors
SELECT pub_id,
    [
        {
            'last_name': p.last_name, 'first_name': p.first_name, 'middle_name': p.middle_name,
            'email': CASE WHEN p.email IS NOT NULL THEN [p.email] END, 'phone': p.phone,
            'type': p.type, 'contributor_type': p.contributor_type
        }
        FOR p IN r.persons IF concat(p.first_name, ' ', p.last_name) NOT ILIKE '%collaboration%'
    ] AS persons,
    [
        {
            'type': 'AUTHOR',
            'name': concat(CASE WHEN p.first_name != '.' THEN p.first_name || ' ' END, p.last_name)
        }
        FOR p IN r.persons IF concat(p.first_name, ' ', p.last_name) ILIKE '%collaboration%'
    ] || sponsors AS organizations
FROM current_records JOIN record_people r USING (record_id) JOIN work_sponsors USING (pub_id)
