"""License wordings as templates, in the markup that public license lists use.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose wording that a text may
leave out. ``<<var;name="...";match="...">>`` stands for wording that may be
replaced: by any words (``.+``, or ``.*`` for none as well) or by one of the
phrases between ``|``.
"""

#: Phrases that name a license on their own: name, label and wording.
PHRASES = [
    ("mit phrase", "mit", "under the MIT License"),
    ("apache phrase", "apache-2", "Apache License, Version 2"),
    ("cc phrase", "cc-by-nc", "CC BY-NC"),
]

PERMISSIVE_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY <<var;name="author";match=".+">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL <<var;name="holder";match=".+">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA,
OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

SOURCE_AND_BINARY = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<var;name="bullet";match=".*">> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <<var;name="bullet";match=".*">> Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""

#: Full texts and notices: name, label and wording.
LICENSES = [
    ("mit", "mit", """
<<beginOptional>>The MIT License (MIT)<<endOptional>> <<var;name="copyright";match=".*">>
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL <<var;name="holder";match=".+">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("isc", "isc", """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="author";match=".+">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""),
    ("bsd two clauses", "bsd-2", SOURCE_AND_BINARY + PERMISSIVE_WARRANTY),
    ("bsd three clauses", "bsd-3", SOURCE_AND_BINARY + """
<<var;name="bullet";match=".*">> Neither the name of <<var;name="organisation";match=".+">> may be used to endorse or
promote products derived from this software without specific prior written permission.""" + PERMISSIVE_WARRANTY),
    ("bsd three clauses, names of contributors", "bsd-3", SOURCE_AND_BINARY + """
<<var;name="bullet";match=".*">> Neither the name of <<var;name="organisation";match=".+">> nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior written
permission.""" + PERMISSIVE_WARRANTY),
    ("apache notice", "apache-2", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this <<var;name="work";match=".+">>
except in compliance with the License. You may obtain a copy of the License at"""),
    ("gnu version 3", "gpl-3", """
GNU General Public License <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
<<beginOptional>>either<<endOptional>> version 3"""),
    ("gnu version 2", "gpl-2", """
GNU General Public License <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
<<beginOptional>>either<<endOptional>> version 2"""),
    ("public domain dedication", "cc0", 'CC0 <<beginOptional>>1.0<<endOptional>> <<var;name="form";match="universal|public domain">>'),
    ("attribution", "cc-by", 'licensed under a Creative Commons Attribution <<var;name="version";match="3|4">>.0'),
    ("attribution, share alike", "cc-by-sa", 'licensed under a Creative Commons Attribution ShareAlike <<var;name="version";match="3|4">>.0'),
    ("attribution, not commercial", "cc-by-nc", 'licensed under a Creative Commons Attribution NonCommercial <<var;name="version";match="3|4">>.0'),
]
