(coalesce(contains(v2locations, '#CI#'), false) OR coalesce(contains(sourcecommonname, '.cl'), false))
